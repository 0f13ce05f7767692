"""Fit a low-order seasonal ARIMA model to a daily series by conditional least squares."""

import numpy as np

WEEK = 7


def fit_and_forecast(series, order, horizon):
    """Return the AICc, the forecasts and their standard errors.

    ``order`` is (p, d, q, P, D, Q) with each 0 or 1. Every factor of the model is then of the
    form 1 - c * B**lag, and keeping each c within (-1, 1) keeps it stationary and invertible.
    If ``order`` is None, the forecast is the series mean and the AICc is None.
    """
    if order is None:
        std_error = np.std(series, ddof=len(series) > 1) * np.sqrt(1 + 1 / len(series))
        return None, np.full(horizon, np.mean(series)), np.full(horizon, std_error)
    p, d, q, seasonal_p, seasonal_d, seasonal_q = order
    free_mask = np.array([p, seasonal_p, q, seasonal_q], dtype=bool)
    diff_poly = _lag_polynomial(d, seasonal_d)
    # Every order drops the same first eight days here, so AICc values are comparable.
    differenced = np.convolve(series, diff_poly, "valid")

    def compute_residuals(coefs):
        return _apply_inverse_filter(
            np.convolve(differenced, _lag_polynomial(*coefs[:2]))[: len(differenced)],
            *coefs[2:]
        )

    coefs = _least_squares(compute_residuals, free_mask)
    residuals = compute_residuals(coefs)
    variance = max(np.mean(residuals**2), 1e-12)
    n_obs = len(residuals)
    n_params = free_mask.sum() + 1
    aicc = n_obs * np.log(variance) + 2 * n_params * n_obs / (n_obs - n_params - 1)

    ar_poly = np.convolve(diff_poly, _lag_polynomial(*coefs[:2]))
    ma_poly = _lag_polynomial(*coefs[2:])
    ma_terms = np.convolve(residuals, ma_poly)[n_obs:]
    forecasts = _extend_series(series, ar_poly, ma_terms, horizon)
    impulse_response = _extend_series(np.zeros(len(ar_poly)), ar_poly, ma_poly, horizon)
    return float(aicc), forecasts, np.sqrt(variance * np.cumsum(impulse_response**2))


def _lag_polynomial(daily, weekly):
    """Return the coefficients of (1 - daily * B) * (1 - weekly * B**7)."""
    return np.convolve([1, -daily], [1, *[0] * (WEEK - 1), -weekly])


def _apply_inverse_filter(values, daily, weekly):
    """Filter ``values`` by the inverse of :func:`_lag_polynomial`.

    Uses the identity 1 / (1 - x) = (1 + x) * (1 + x**2) * (1 + x**4) * ...
    """
    values = values.copy()
    for weight, lag in ((daily, 1), (weekly, WEEK)):
        while weight and lag < len(values):
            values[lag:] += weight * values[:-lag]
            weight, lag = weight * weight, 2 * lag
    return values


def _least_squares(residual_fn, free_mask):
    """Fit four coefficients by damped Gauss-Newton, fixing those outside ``free_mask`` at 0."""
    coefs = np.where(free_mask, [0.1, 0.1, 0.5, 0.5], 0.0)
    residuals = residual_fn(coefs)
    basis = np.eye(len(coefs))[free_mask]
    for _ in range(30 if free_mask.any() else 0):
        jacobian = np.array(
            [(residual_fn(coefs + 1e-6 * e) - residuals) / 1e-6 for e in basis]
        )
        step = np.linalg.lstsq(jacobian.T, -residuals, rcond=None)[0] @ basis
        trials = [
            np.clip(coefs + step / damping, -0.99, 0.99) for damping in (1, 3, 10, 30)
        ]
        trial = min(trials, key=lambda c: np.sum(residual_fn(c) ** 2))
        trial_residuals = residual_fn(trial)
        if trial_residuals @ trial_residuals >= (1 - 1e-6) * (residuals @ residuals):
            break
        coefs, residuals = trial, trial_residuals
    return coefs


def _extend_series(history, ar_poly, inputs, horizon):
    """Return the next ``horizon`` values of ``history`` by autoregressive recursion.

    Convolving the extended series with ``ar_poly`` gives ``inputs``, followed by zeros.
    """
    n_lags = len(ar_poly) - 1
    values = list(history[-n_lags:])
    for input_value in np.pad(inputs, (0, horizon))[:horizon]:
        values.append(input_value - ar_poly[:0:-1] @ values[-n_lags:])
    return np.array(values[n_lags:])
