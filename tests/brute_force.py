"""Brute-force reference implementations for validating the distributed statistics."""

import numpy as np
import pandas as pd


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def build_design_matrix(
    train_df: pd.DataFrame, df: pd.DataFrame, features
) -> pd.DataFrame:
    """Encode ``df`` using statistics from ``train_df``, naming each column with a (feature, category) pair."""
    columns = {("intercept", ""): np.ones(len(df))}
    for name in features.numeric:
        imputed = train_df[name].fillna(train_df[name].median())
        columns[name, ""] = (
            df[name].fillna(train_df[name].median()) - imputed.mean()
        ) / (imputed.std(ddof=0) or 1)
    for name in features.categorical:
        columns |= {
            (name, value): df[name] == value for value in train_df[name].unique()
        }
    return pd.DataFrame(columns, dtype=float)


class LogisticProblem:
    """Logistic regression with class-balanced log loss and an L2 penalty. Column 0 is the unpenalised intercept."""

    def __init__(self, inputs: pd.DataFrame, labels: pd.Series):
        self.inputs = inputs.to_numpy()
        self.labels = labels.to_numpy()
        self.weights = len(labels) / (2 * np.bincount(self.labels))[self.labels]
        self.penalised = np.arange(inputs.shape[1]) > 0

    def objective(self, coefficients: np.ndarray) -> float:
        logits = self.inputs @ coefficients
        return (
            self.weights @ (np.logaddexp(0, logits) - self.labels * logits)
            + self.penalised @ coefficients**2 / 2
        )

    def optimum(self) -> np.ndarray:
        coefficients = np.zeros(self.inputs.shape[1])
        for _ in range(40):
            probabilities = 1 / (1 + np.exp(-self.inputs @ coefficients))
            gradient = (
                self.inputs.T @ (self.weights * (probabilities - self.labels))
                + self.penalised * coefficients
            )
            hessian = (
                self.inputs.T * self.weights * probabilities * (1 - probabilities)
            ) @ self.inputs + np.diag(self.penalised)
            coefficients -= np.linalg.solve(hessian, gradient)
        return coefficients
