"""Bayesian media mix model for a single market, which Spark fits on each market's 156 training rows.

Revenue, scaled by its mean, is the sum of an intercept, the controls, the channel contributions and
Gaussian noise. The controls enter linearly with normal priors, so they are marginalised out. A point is a vector
of the remaining parameters: logit(alpha), log(lam) and log(beta) per channel, then the log noise standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
import pandas as pd

from patronage.media.response import CHANNELS, LAGS
from patronage.models.newton import Solution, minimise

# Mean and standard deviation of each normal prior: first for the sampled parameters on their
# unconstrained scales, then for each control coefficient, keyed by the control's SQL expression.
CHANNEL_PRIORS = {
    "alpha": (-0.7, 1.2),
    "lam": (math.log(0.6), 0.7),
    "beta": (math.log(0.15), 1.0),
}
NOISE_PRIOR = (math.log(0.05), 1.0)
CONTROL_PRIORS = {
    "1D": (0.6, 0.3),
    "t": (0.0, 0.2),
    "sin_1": (0.0, 0.1),
    "cos_1": (0.0, 0.1),
    "sin_2": (0.0, 0.1),
    "cos_2": (0.0, 0.1),
    "competitor_index - 1": (0.0, 0.3),
    "event_flag": (0.0, 0.15),
}
PRIOR_MEAN, PRIOR_DEVIATION = np.array(
    [*(prior for prior in CHANNEL_PRIORS.values() for _ in CHANNELS), NOISE_PRIOR]
).T
CONTROL_MEAN, CONTROL_DEVIATION = np.array(list(CONTROL_PRIORS.values())).T

_LAG_WEEKS = np.arange(LAGS)[::-1]
_MIN_VARIANCE = 1e-8
# Three tuned leapfrog steps span about a quarter period of a Gaussian posterior, which minimises autocorrelation.
_LEAPS, _TARGET_ACCEPTANCE = 3, 0.8
_DRAWS_BETWEEN_CHECKS = 250


def unpack_channel_parameters(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert unconstrained points to ``alpha``, ``lam`` and ``beta``, each of shape (channel, point)."""
    logit_alpha, log_lam, log_beta = np.clip(points[:, :-1], -30, 30).T.reshape(
        3, len(CHANNELS), -1
    )
    return 1 / (1 + np.exp(-logit_alpha)), np.exp(log_lam), np.exp(log_beta)


class MarketPosterior:
    """Posterior distribution given a market's training weeks. If revenue is zero in every week, it cannot be
    scaled and the posterior equals the prior.
    """

    def __init__(
        self,
        weeks: pd.DataFrame,
        mean: np.ndarray = PRIOR_MEAN,
        std: np.ndarray = PRIOR_DEVIATION,
    ):
        self.prior_mean, self.prior_deviation = mean, std
        weeks = weeks.sort_values("week_index")
        spend = np.array([np.stack(weeks[f"{channel}_recent"]) for channel in CHANNELS])
        self.unit = float(weeks["revenue"].abs().mean())
        fit_rows = slice(len(weeks) if self.unit else 0)
        self.used = spend.any(axis=(1, 2))
        self.spend = np.ascontiguousarray(spend[:, fit_rows].transpose(0, 2, 1))
        self.controls = np.stack(weeks["controls"])[fit_rows]
        revenue = weeks["revenue"].to_numpy()[fit_rows]
        self.target = revenue / (self.unit or 1.0) - self.controls @ CONTROL_MEAN
        self.basis, singular_values, _ = np.linalg.svd(
            self.controls * CONTROL_DEVIATION, full_matrices=False
        )
        self.control_variance = singular_values**2

    def _media(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals, of shape (point, week), and the media effect's Jacobian (parameter, point, week)."""
        alpha, lam, beta = (
            values[:, :, None] for values in unpack_channel_parameters(points)
        )
        weights = alpha**_LAG_WEEKS
        weights /= weights.sum(axis=2, keepdims=True)
        adstock = weights @ self.spend
        adstock_grad = (
            (1 - alpha) * weights * (_LAG_WEEKS - (weights @ _LAG_WEEKS)[:, :, None])
        ) @ self.spend
        unit_effect = beta / (adstock + lam)
        effect = unit_effect * adstock
        marginal_effect = unit_effect * unit_effect * (lam / beta)
        jacobian = np.concatenate(
            [marginal_effect * adstock_grad, -marginal_effect * adstock, effect]
        )
        return self.target - effect.sum(axis=0), jacobian

    def _weigh(self, rows: np.ndarray, noise_var: np.ndarray) -> np.ndarray:
        """Multiply rows of weekly values by the inverse covariance of the noise and marginalised controls."""
        explained = (rows @ self.basis) * (
            self.control_variance / (self.control_variance + noise_var)
        )
        return (rows - explained @ self.basis.T) / noise_var

    def energy(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log posterior and its gradient at each point."""
        residuals, jacobian = self._media(points)
        noise_var = _noise_variance(points)
        weighted_residuals = self._weigh(residuals, noise_var)
        eigenvalues = self.control_variance + noise_var
        dof = len(self.target) - len(self.control_variance)
        prior_z = (points - self.prior_mean) / self.prior_deviation
        weighted_rss = (residuals * weighted_residuals).sum(1)
        log_determinant = dof * np.log(noise_var[:, 0]) + np.log(eigenvalues).sum(1)
        noise_grad = (
            dof / noise_var[:, 0]
            + (1 / eigenvalues).sum(1)
            - (weighted_residuals**2).sum(1)
        )
        gradient = prior_z / self.prior_deviation
        gradient[:, :-1] -= np.einsum("kpw,pw->pk", jacobian, weighted_residuals)
        gradient[:, -1] += (noise_var[:, 0] - _MIN_VARIANCE) * noise_grad
        return (weighted_rss + log_determinant + (prior_z**2).sum(1)) / 2, gradient

    def curvature(self, point: np.ndarray) -> np.ndarray:
        """Approximate the Hessian as the Fisher information plus the prior precision."""
        jacobian = self._media(point[None])[1][:, 0]
        noise_var = _noise_variance(point[None])
        hessian = np.diag(self.prior_deviation**-2.0)
        hessian[:-1, :-1] += jacobian @ self._weigh(jacobian, noise_var).T
        hessian[-1, -1] += 2 * (len(self.target) - len(self.control_variance))
        return hessian

    def mode(self) -> Solution:
        """Find the maximum a posteriori (MAP) estimate."""

        def objective(point: np.ndarray):
            energies, gradients = self.energy(point[None])
            return energies[0], gradients[0], self.curvature(point)

        return minimise(objective, self.prior_mean, longest_step=1.0, tolerance=1e-5)

    def control_coefficients(self, point: np.ndarray) -> np.ndarray:
        """Return the conditional mean of the control coefficients at a point, in revenue units."""
        weighted_residuals = self._weigh(
            self._media(point[None])[0], _noise_variance(point[None])
        )[0]
        return (
            CONTROL_MEAN + CONTROL_DEVIATION**2 * (weighted_residuals @ self.controls)
        ) * self.unit

    def sample(
        self,
        rng: np.random.Generator,
        num_chains: int,
        max_draws: int,
        num_warmup: int,
        should_stop: Callable[[np.ndarray], bool] = lambda _: False,
    ) -> np.ndarray:
        """Run Hamiltonian Monte Carlo from near the mode for ``max_draws`` draws per chain or until ``should_stop``."""
        return sample_market_batch(
            [self], [rng], num_chains, max_draws, num_warmup, should_stop
        )[0]


class _MarketBatch:
    """Market posteriors stacked along the first axis, with weeks and controls zero-padded to a common shape."""

    def __init__(self, markets: Sequence[MarketPosterior]):
        num_weeks = max(len(market.target) for market in markets)
        num_controls = len(CONTROL_PRIORS)

        def pad_and_stack(name: str, *shape: int) -> np.ndarray:
            padded = np.zeros((len(markets), *shape))
            for dest, values in zip(
                padded, (getattr(market, name) for market in markets)
            ):
                dest[tuple(map(slice, values.shape))] = values
            return padded

        # Append a lag of ones so that a single matrix product gives adstock plus ``lam``.
        self.spend = pad_and_stack("spend", len(CHANNELS), LAGS + 1, num_weeks)
        self.spend[:, :, LAGS] = 1
        self.target = pad_and_stack("target", num_weeks)[:, None]
        self.basis = pad_and_stack("basis", num_weeks, num_controls)
        self.control_variance = pad_and_stack("control_variance", num_controls)[:, None]
        self.mean, self.deviation = (
            pad_and_stack(f"prior_{name}", len(PRIOR_MEAN))[:, None]
            for name in ("mean", "deviation")
        )
        self.free = np.array(
            [[len(market.target) - num_controls] for market in markets]
        )

    def energy(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`MarketPosterior.energy` per market and point. Gradients are summed over weeks for each lag."""
        unconstrained = np.clip(points[..., :-1], -30, 30).mT.reshape(
            len(points), 3, len(CHANNELS), -1
        )
        odds, lam, beta = np.exp(unconstrained).swapaxes(0, 1)
        alpha, beta_lam = odds / (1 + odds), beta * lam
        weights = np.ones((LAGS, *alpha.shape))
        for lag in reversed(range(LAGS - 1)):
            weights[lag] = weights[lag + 1] * alpha
        weights /= weights.sum(axis=0)
        inv_denominator = np.stack([*weights, lam], axis=3) @ self.spend
        np.reciprocal(inv_denominator, out=inv_denominator)
        residuals = np.einsum("mcp,mcpw->mpw", beta_lam, inv_denominator)
        residuals -= beta.sum(axis=1)[..., None]
        residuals += self.target

        noise_var = _noise_variance(points)
        eigenvalues = self.control_variance + noise_var
        weighted_residuals = (
            residuals
            - ((residuals @ self.basis) * (self.control_variance / eigenvalues))
            @ self.basis.mT
        )
        weighted_residuals *= 1 / noise_var
        inv_denominator *= inv_denominator
        inv_denominator *= weighted_residuals[:, None]
        lag_sums = np.moveaxis(inv_denominator @ self.spend.mT, 3, 0)
        noise_var = noise_var[..., 0]
        lag_terms = weights * lag_sums[:LAGS]
        lags = _LAG_WEEKS[:, None, None, None]
        adstock_term = lag_terms.sum(axis=0)
        channel_grads = [
            beta_lam
            * (1 - alpha)
            * (
                (lags * lag_terms).sum(axis=0)
                - (lags * weights).sum(axis=0) * adstock_term
            ),
            -beta_lam * adstock_term,
            beta * weighted_residuals.sum(axis=2)[:, None]
            - beta_lam * (adstock_term + lam * lag_sums[LAGS]),
        ]
        prior_z = (points - self.mean) / self.deviation
        gradient = prior_z / self.deviation
        gradient[..., :-1] -= np.concatenate(channel_grads, axis=1).mT
        noise_grad = (
            self.free / noise_var
            + (1 / eigenvalues).sum(axis=2)
            - np.vecdot(weighted_residuals, weighted_residuals)
        )
        gradient[..., -1] += (noise_var - _MIN_VARIANCE) * noise_grad
        log_determinant = self.free * np.log(noise_var) + np.log(eigenvalues).sum(
            axis=2
        )
        return (
            np.vecdot(residuals, weighted_residuals)
            + log_determinant
            + np.vecdot(prior_z, prior_z)
        ) / 2, gradient


def sample_market_batch(
    markets: Sequence[MarketPosterior],
    rngs: Sequence[np.random.Generator],
    num_chains: int,
    max_draws: int,
    num_warmup: int,
    should_stop: Callable[[np.ndarray], bool],
) -> list[np.ndarray]:
    """Run :meth:`~MarketPosterior.sample` for several markets, each with its own generator and early stopping.

    A single market's arrays are so small that NumPy call overhead dominates, so steps are vectorised across markets.
    """
    modes = np.array([market.mode().point for market in markets])
    cholesky = np.linalg.cholesky(
        np.linalg.inv([market.curvature(mode) for market, mode in zip(markets, modes)])
    )
    active, samples = list(range(len(markets))), [
        np.empty((num_chains, max_draws, modes.shape[1])) for _ in markets
    ]

    def draw_per_market(method: Callable, *args) -> np.ndarray:
        return np.array([method(rngs[i], *args) for i in active])

    normal_args = np.random.Generator.standard_normal, (num_chains, modes.shape[1])
    points, batch = modes[:, None] + draw_per_market(
        *normal_args
    ) @ cholesky.mT, _MarketBatch(markets)
    (energies, gradients), step_size = batch.energy(points), np.full(len(markets), 0.3)
    for iteration in range(num_warmup + max_draws):
        momentum = draw_per_market(*normal_args)
        uniforms = draw_per_market(np.random.Generator.random, (2, num_chains))
        jittered_step = (step_size[:, None] * (0.6 + (1.4 - 0.6) * uniforms[:, 0]))[
            ..., None
        ]
        initial_hamiltonian = energies + (momentum**2).sum(2) / 2
        proposal = points
        whitened_grad = gradients @ cholesky
        for _ in range(_LEAPS):
            momentum = momentum - jittered_step / 2 * whitened_grad
            proposal = proposal + jittered_step * (momentum @ cholesky.mT)
            proposal_energies, proposal_gradients = batch.energy(proposal)
            whitened_grad = proposal_gradients @ cholesky
            momentum = momentum - jittered_step / 2 * whitened_grad
        accept_prob = np.fmax(
            np.exp(
                np.minimum(
                    initial_hamiltonian - proposal_energies - (momentum**2).sum(2) / 2,
                    0,
                )
            ),
            0,
        )
        accepted = uniforms[:, 1] < accept_prob
        points[accepted], energies[accepted], gradients[accepted] = (
            proposal[accepted],
            proposal_energies[accepted],
            proposal_gradients[accepted],
        )
        if iteration < num_warmup:
            step_size *= np.exp(
                (accept_prob.mean(axis=1) - _TARGET_ACCEPTANCE)
                / math.sqrt(iteration + 1)
            )
            continue
        num_draws = iteration - num_warmup + 1
        for i, market_points in zip(active, points):
            samples[i][:, num_draws - 1] = market_points
        if num_draws % _DRAWS_BETWEEN_CHECKS == 0:
            still_active = np.array(
                [not should_stop(samples[i][:, :num_draws]) for i in active]
            )
            for i in compress(active, ~still_active):
                samples[i] = samples[i][:, :num_draws].copy()
            if not (active := list(compress(active, still_active))):
                break
            points, energies, gradients, step_size, cholesky = (
                arr[still_active]
                for arr in (points, energies, gradients, step_size, cholesky)
            )
            batch = _MarketBatch([markets[i] for i in active])
    return samples


def _noise_variance(points: np.ndarray) -> np.ndarray:
    return _MIN_VARIANCE + np.exp(2 * np.minimum(points[..., -1:], 30))
