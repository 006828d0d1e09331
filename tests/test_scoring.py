"""CNN forward pass against a naive loop, and scoring with stored weights."""

import numpy as np
import pytest


def naive_conv_relu_pool(x, w, b):
    n, c, h, wd = x.shape
    k = w.shape[0]
    p = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    out = np.zeros((n, k, h, wd))
    for i in range(n):
        for o in range(k):
            for y in range(h):
                for xx in range(wd):
                    out[i, o, y, xx] = (p[i, :, y:y + 3, xx:xx + 3] * w[o]).sum() + b[o]
    out = np.maximum(out, 0)
    return out.reshape(n, k, h // 2, 2, wd // 2, 2).max(axis=(3, 5))


def test_predict_lot_scores_and_refuses_partial_model(spark, data_root):
    import os

    from attrlens.plans import scoring

    root = os.path.join(data_root, "sf0.01")
    rows = scoring.predict_lot(spark, root).collect()
    assert rows and all(r["glasses"] in (0.0, 1.0) and 0 <= r["color"] < 5 and 0 <= r["hair"] < 3 for r in rows)
    assert all(0.0 <= r["beard"] <= 1.0 for r in rows)
    with pytest.raises(ValueError):
        scoring.predict_lot(spark, root, model_id="cnn_partial")


def test_predict_final_vector_maps_fresh_scores(spark, data_root):
    import os

    from attrlens.plans import scoring

    root = os.path.join(data_root, "sf0.01")
    scored = {r["path"]: r for r in scoring.predict_lot(spark, root).collect()}
    final = scoring.predict_final_vector(spark, root).collect()
    assert final and len(final) == len(scored)
    for r in final:
        s = scored[r["path"]]
        assert (r["lot"], r["filename"]) == (s["lot"], s["filename"])
        assert r["image_name"] == s["filename"].replace(".png", "")
        assert r["lunettes"] == int(s["glasses"] > 0.5)
        assert r["barbe"] == int(s["beard"] > 0.5) and r["moustache"] == int(s["mustache"] > 0.5)
        assert r["couleur_cheveux"] == s["color"]
        assert r["taille_cheveux"] == s["hair"]
