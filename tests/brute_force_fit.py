"""Slow reference fit on one row per report, implemented independently of the library."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from puddlecast.operators.features import FEATURES
from puddlecast.plans.inputs_sql import LABELLED
from tests.helpers import connect_duckdb


def load_labelled_reports(data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(f"WITH {LABELLED} SELECT * FROM labelled").df()


@dataclass
class ReferenceModel:
    """``parameters`` has one row per class in ``codes``: the intercept, then a weight for each of ``features``."""

    codes: list[int]
    features: list[str]
    parameters: np.ndarray

    def probabilities(self, reports: pd.DataFrame) -> np.ndarray:
        logits = (
            self.parameters[:, 0]
            + reports[self.features].to_numpy(float) @ self.parameters[:, 1:].T
        )
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    def losses(self, reports: pd.DataFrame) -> np.ndarray:
        return -np.log(
            self.probabilities(reports)[
                reports["target"].to_numpy()[:, None] == self.codes
            ]
        )

    def objective(self, reports: pd.DataFrame, penalty: float = 1) -> float:
        return (
            self.losses(reports).sum()
            + penalty / 2 * (self.parameters[:, 1:] ** 2).sum()
        )


def fit_reference_model(
    reports: pd.DataFrame, features=FEATURES, penalty: float = 1
) -> ReferenceModel:
    """Fit by gradient descent preconditioned with a fixed Hessian bound, so the objective never increases."""
    codes = sorted(set(reports["target"]))
    design = np.column_stack(
        [np.ones(len(reports)), reports[list(features)].to_numpy(float)]
    )
    one_hot = reports["target"].to_numpy()[:, None] == codes
    ridge = np.array([0.0] + [penalty] * len(features))
    preconditioner = np.linalg.inv(design.T @ design / 2 + np.diag(ridge))
    parameters = np.zeros((len(codes), len(ridge)))
    for _ in range(1_000_000):
        odds = np.exp(design @ parameters.T)
        step = (
            (odds / odds.sum(axis=1, keepdims=True) - one_hot).T @ design
            + ridge * parameters
        ) @ preconditioner
        step[0] *= len(codes) > 2
        parameters -= step
        if abs(step).max() < 1e-11:
            return ReferenceModel(codes, list(features), parameters)
    raise AssertionError("the plain fit did not converge")
