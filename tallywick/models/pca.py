"""Principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallywick.operators.moments import Moments


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A centred projection onto the leading eigenvectors of the covariance, stored as the columns of ``axes``."""

    mean: np.ndarray
    axes: np.ndarray
    explained_ratio: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, count: int) -> PrincipalComponents:
        """Fit the top ``count`` components, each signed so that its largest-magnitude entry is positive."""
        eigvals, eigvecs = np.linalg.eigh(moments.covariance)
        eigvals = eigvals[::-1][:count]
        axes = eigvecs[:, ::-1][:, :count]
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
        )
        return cls(
            moments.mean, axes, eigvals / (np.trace(moments.covariance) or np.nan)
        )

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.axes
