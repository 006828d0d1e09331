"""Losses over stored logits, against a plain loop."""

import math
import os

from attrlens.operators import evaluation


def _softmax(z, y):
    top = max(z)
    return top - z[y] + math.log(sum(math.exp(x - top) for x in z))


def _sigmoid(z, y):
    return _softmax([0.0, z], int(y))


def test_losses_are_those_of_a_plain_loop(spark):
    rows = [([z, -z, 0.5, *(z * k for k in (0, 1, -1, 0.5, 0.1)), 1.0 + shift, z + shift, shift], g, 1 - g, 1, k, k % 3)
            for z in (0.0, 3.5, 1000.0, -1000.0) for g in (0, 1) for k in range(5) for shift in (0.0, 500.0)]
    outputs = spark.createDataFrame(rows, "logits array<double>, glasses int, beard int, mustache int, color int, hair int")
    for r in evaluation.task_losses(outputs).collect():
        z = r["logits"]
        want = [_sigmoid(z[0], r["glasses"]), _sigmoid(z[1], r["beard"]), _sigmoid(z[2], r["mustache"]),
                _softmax(z[3:8], r["color"]), _softmax(z[8:], r["hair"])]
        got = [r[f"loss_{t}"] for t in ("glasses", "beard", "mustache", "color", "hair")]
        assert all(math.isfinite(g) and g >= 0 and abs(g - w) < 1e-9 for g, w in zip(got, want))
        assert abs(r["loss"] - sum(want)) < 1e-9
