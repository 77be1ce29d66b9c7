"""Naive single-machine reference implementations of the library's Spark computations."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from types import SimpleNamespace

import numpy as np

MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "#NA",
    "#N/A",
]
MISSING_TOKENS += ["#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
EXPORT_HEADERS = [
    "Participant name",
    "Recording name",
    "Pupil diameter right",
    "Pupil diameter left",
    "Eye movement type",
    "Gaze event duration",
    "Event",
]
FORM_HEADERS = ["Total Score original", "Total Score extended", "Remarks"]
DEFAULT_RIDGE = SimpleNamespace(
    max_rounds=300,
    alpha_1=1e-6,
    alpha_2=1e-6,
    lambda_1=1e-6,
    lambda_2=1e-6,
    alpha_init=None,
    lambda_init=None,
)


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_export_csv(text: str) -> list[list[str]]:
    return list(
        csv.reader(
            line
            for line in re.split(r"\r?\n", text.removeprefix("\ufeff"))
            if line.strip()
        )
    )


def _select_by_header(
    records: list[list[str]], columns: Iterable[str]
) -> Iterable[tuple[int, list[str | None]]]:
    for row_in_file, record in enumerate(records[1:], start=1):
        indices = [
            records[0].index(name) if name in records[0] else math.inf
            for name in columns
        ]
        values = [record[index] if index < len(record) else "" for index in indices]
        yield row_in_file, [
            None if value in MISSING_TOKENS else value for value in values
        ]


def parse_export_samples(files: Iterable[dict]) -> list[tuple]:
    rows = []
    for file in files:
        path = file["file_path"]
        if "/" not in path and path.endswith(".csv"):
            cohort = (
                "Test group experiment"
                if "letter" in path
                else "Control group experiment"
            )
            records = parse_export_csv(file["file_text"])
            for row_in_file, (*fields, duration, event) in _select_by_header(
                records, EXPORT_HEADERS
            ):
                rows.append(
                    (path, row_in_file, cohort, *fields, number(duration), event)
                )
    return rows


def forms(files: Iterable[dict]) -> list[tuple]:
    rows = []
    for file in files:
        reader = csv.reader(
            io.StringIO(file["file_bytes"].decode("cp1252"), newline="")
        )
        records = [
            record for record in reader if len(record) > 1 or "".join(record).strip()
        ]
        for row_in_file, (original, extended, remarks) in _select_by_header(
            records, FORM_HEADERS
        ):
            rows.append(
                (
                    file["file_name"],
                    row_in_file,
                    file["wave"],
                    number(original),
                    number(extended),
                    remarks,
                )
            )
    return rows


def held_out_quotas(labels: Sequence[float]) -> dict[float, int]:
    label_counts = Counter(labels)
    n_test = -(-3 * len(labels) // 10)
    quotas = {
        label: n_test * count // len(labels) for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(n_test * label_counts[label] % len(labels)), label),
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def standardise(x: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = x if like is None else like
    has_variance = like.min(axis=0) < like.max(axis=0)
    return np.where(
        has_variance,
        (x - like.mean(axis=0)) / np.where(has_variance, like.std(axis=0), 1),
        0,
    )


def rmse(predicted: np.ndarray, actual: np.ndarray) -> float:
    return math.sqrt(np.mean(np.square(np.asarray(predicted) - np.asarray(actual))))


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    weights = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-10) @ (y - y.mean())
    return weights, y.mean() - x.mean(axis=0) @ weights


def fit_bayesian_ridge(
    x: np.ndarray, y: np.ndarray, settings: SimpleNamespace = DEFAULT_RIDGE
) -> tuple[np.ndarray, float, float, float]:
    """Fit directly on the rows and return the weights, intercept, noise precision and weight precision."""
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    gram = x_centred.T @ x_centred
    eigenvalues = np.linalg.eigvalsh(gram).clip(0)
    alpha, lambda_ = (
        settings.alpha_init or 1 / (y.var() + 2.2e-16),
        settings.lambda_init or 1.0,
    )

    def solve() -> np.ndarray:
        return np.linalg.solve(
            gram + lambda_ / alpha * np.eye(len(gram)), x_centred.T @ y_centred
        )

    prev_weights = None
    for _ in range(settings.max_rounds):
        weights = solve()
        gamma = np.sum(alpha * eigenvalues / (lambda_ + alpha * eigenvalues))
        lambda_ = (gamma + 2 * settings.lambda_1) / (
            weights @ weights + 2 * settings.lambda_2
        )
        squared_error = np.sum((y_centred - x_centred @ weights) ** 2)
        alpha = (len(y) - gamma + 2 * settings.alpha_1) / (
            squared_error + 2 * settings.alpha_2
        )
        if prev_weights is not None and np.abs(weights - prev_weights).sum() < 1e-3:
            break
        prev_weights = weights
    return solve(), y.mean() - x.mean(axis=0) @ solve(), alpha, lambda_


def impurity(y: np.ndarray, classifies: bool) -> float:
    """Return the Gini impurity (classification) or variance (regression), multiplied by the row count."""
    if classifies:
        return len(y) - sum(count**2 for count in Counter(y).values()) / len(y)
    return len(y) * y.var()


def find_best_splits(
    x: np.ndarray, y: np.ndarray, classifies: bool
) -> list[tuple[float, int, float]]:
    """Return (gain, feature, threshold) for every split tied for the highest gain, using exhaustive search."""
    splits = []
    for feature, column in enumerate(x.T):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            left_mask = column <= threshold
            gain = (
                impurity(y, classifies)
                - impurity(y[left_mask], classifies)
                - impurity(y[~left_mask], classifies)
            )
            splits.append((gain, feature, threshold))
    best_gain, *_ = max(splits)
    return [split for split in splits if math.isclose(split[0], best_gain)]


def tree(
    x: np.ndarray, y: np.ndarray, depth: int, classifies: bool = False
) -> Callable[[np.ndarray], float]:
    if depth == 0 or y.min() == y.max():
        leaf_value = max(sorted(set(y)), key=list(y).count) if classifies else y.mean()
        return lambda row: leaf_value
    _, feature, threshold = find_best_splits(x, y, classifies)[0]
    left_mask = x[:, feature] <= threshold
    left_tree, right_tree = (
        tree(x[mask], y[mask], depth - 1, classifies)
        for mask in (left_mask, ~left_mask)
    )
    return lambda row: left_tree(row) if row[feature] <= threshold else right_tree(row)
