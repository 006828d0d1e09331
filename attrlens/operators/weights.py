"""Stored model weights: name normalisation and checks against the expected layers."""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrlens import spec


def check_weights(weights: DataFrame, expected=spec.EXPECTED_LAYERS) -> DataFrame:
    """One row per (model_id, expected or stored layer): ok, shape_mismatch, missing or unexpected.

    A leading 'module.' is stripped from stored names.  The expected layer
    list is a literal array exploded per model, so no join of all pairs is
    needed.
    """
    stored = weights.select(
        "model_id", F.regexp_replace("name", r"^module\.", "").alias("name"), "shape",
        F.size("values").cast("long").alias("n_values"),
    ).dropDuplicates(["model_id", "name"])
    exp_arr = F.array(*[
        F.struct(F.lit(n).alias("name"), F.array(*[F.lit(d) for d in shape]).cast("array<int>").alias("exp_shape"),
                 F.lit(prod(shape)).cast("long").alias("exp_n"))
        for n, shape in expected
    ])
    exp = weights.select("model_id").distinct().select("model_id", F.explode(exp_arr).alias("e")).select(
        "model_id", "e.*")
    joined = exp.join(stored, ["model_id", "name"], "full")
    product = F.aggregate(F.col("shape"), F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))
    status = (
        F.when(F.col("exp_shape").isNull(), "unexpected")
        .when(F.col("n_values").isNull(), "missing")
        .when((F.col("shape") != F.col("exp_shape")) | (F.col("n_values") != product), "shape_mismatch")
        .otherwise("ok")
    )
    return joined.select("model_id", "name", status.alias("status"), "n_values")


def require_complete(checks: DataFrame, model_id: str) -> None:
    """Raises unless every layer of ``model_id`` is 'ok' (refuse to score otherwise)."""
    bad = checks.where((F.col("model_id") == model_id) & (F.col("status") != "ok")).limit(5).collect()
    if bad:
        raise ValueError(f"model {model_id} cannot score: " + ", ".join(f"{r['name']}={r['status']}" for r in bad))
    if not checks.where(F.col("model_id") == model_id).limit(1).collect():
        raise ValueError(f"model {model_id} not found")
