import numpy as np
import pytest

from faultline.operators.recurrent import init_params, loss_and_grads


@pytest.mark.parametrize("cell,layers", [("LSTM", 1), ("GRU", 2), ("LSTM", 2)])
def test_gradients_match_finite_differences(cell, layers):
    rng = np.random.default_rng(0)
    cfg = {"cell": cell, "units": 5, "layers": layers, "dropout": 0.0}
    p = init_params(cell, 3, 5, layers, 4, 2, seed=1)
    x = rng.normal(size=(6, 4, 3))
    comp = rng.integers(0, 4, 6)
    t = rng.normal(size=6)
    w = rng.uniform(1, 5, 6)
    _, g, _ = loss_and_grads(p, cfg, x, comp, t, w, rng, over=4.0)
    eps = 1e-6
    for k in p:
        flat = p[k].reshape(-1)
        for i in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + eps
            lp = loss_and_grads(p, cfg, x, comp, t, w, rng, over=4.0)[0]
            flat[i] = old - eps
            lm = loss_and_grads(p, cfg, x, comp, t, w, rng, over=4.0)[0]
            flat[i] = old
            num = (lp - lm) / (2 * eps)
            assert abs(num - g[k].reshape(-1)[i]) < 1e-5 * max(1.0, abs(num)), (k, i, num, g[k].reshape(-1)[i])
