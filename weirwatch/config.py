"""Tunable parameters with their defaults, and a loader for TOML parameter files."""

from __future__ import annotations

import dataclasses
import tomllib
from dataclasses import dataclass

# Model size limits. Any data collected or broadcast per feature, class or node is validated
# against these.
MAX_FEATURES = 10_000
MAX_CLASSES = 10_000
MAX_NODES = 5_000_000


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class PrepareParams:
    """Parameters for building training and test sets from labelled flows.

    Each training class is resampled to ``class_rows`` rows. ``cap_at_mean`` caps that target at
    the mean class size, to avoid excessive oversampling of small inputs.
    """

    test_share: float = 0.2
    null_threshold: float = 0.5
    split_seed: int = 42
    balance: bool = True
    balance_seed: int = 42
    class_rows: int = 100_000
    cap_at_mean: bool = False
    neighbours: int = 5

    def __post_init__(self) -> None:
        _require(0 <= self.test_share < 1, "test_share must be in [0, 1)")
        _require(0 <= self.null_threshold <= 1, "null_threshold must be in [0, 1]")
        _require(self.class_rows > 0, "class_rows must be positive")
        _require(self.neighbours > 0, "neighbours must be positive")


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Nodes with fewer than ``min_split_rows`` rows are not split.

    Forest size grows with the training set, so at most ``class_rows`` rows are randomly sampled
    per class. A tree that still exceeds its share of `MAX_NODES` is pruned to the splits that
    cover the most rows.
    """

    trees: int = 100
    max_depth: int = 20
    min_split_rows: int = 5
    max_bins: int = 32
    class_rows: int = 100_000
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.trees <= MAX_NODES, f"trees must be from 1 to {MAX_NODES}")
        _require(self.class_rows > 0, "class_rows must be positive")


@dataclass(frozen=True)
class BoostParams:
    """Multi-class gradient boosting parameters. ``row_share`` is the per-round subsample ratio."""

    rounds: int = 100
    max_depth: int = 6
    max_leaves: int | None = None
    learning_rate: float = 0.1
    row_share: float = 1.0
    l2: float = 1.0
    min_child_hessian: float = 0.001
    max_bins: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.rounds > 0, "rounds must be positive")
        _require(1 <= self.max_depth <= 30, "max_depth must be from 1 to 30")
        _require(
            self.max_leaves is None or self.max_leaves > 1, "max_leaves must be above 1"
        )
        _require(2 <= self.max_bins <= 256, "max_bins must be from 2 to 256")
        _require(0 < self.row_share <= 1, "row_share must be in (0, 1]")
        _require(
            self.l2 > 0 and self.min_child_hessian > 0,
            "regularisation must be positive",
        )


@dataclass(frozen=True)
class TrainParams:
    """Candidate ensembles for model selection, listed in tie-breaking order."""

    random_forest: ForestParams = ForestParams()
    boosted_depthwise: BoostParams = BoostParams(row_share=0.8)
    boosted_leafwise: BoostParams = BoostParams(max_leaves=63)

    def by_model(self) -> dict[str, ForestParams | BoostParams]:
        return {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }


@dataclass(frozen=True)
class ServingParams:
    """Parameters for scoring flows.

    With a challenger model, ``mode`` is ``shadow``, ``solo``, or ``split``, which routes ``share``
    of the flows to the challenger. ``explain`` adds the top three features for each prediction,
    ranked by ``shapley`` values or by the cheaper decision ``path`` attribution.
    """

    mode: str = "shadow"
    share: float = 0.1
    seed: int = 42
    explain: str | None = None

    def __post_init__(self) -> None:
        _require(
            self.mode in ("shadow", "split", "solo"),
            "mode must be shadow, split or solo",
        )
        _require(0 <= self.share <= 1, "share must be in [0, 1]")
        _require(
            self.explain in (None, "shapley", "path"), "explain must be shapley or path"
        )


@dataclass(frozen=True)
class DriftParams:
    """Sample sizes and thresholds for detecting feature-level and dataset-level drift.

    The baseline is all training flows, or a uniform sample of ``baseline_rows`` of them.
    """

    baseline_rows: int | None = None
    baseline_seed: int = 42
    buffer_rows: int = 500
    min_rows: int = 10
    significance: float = 0.05
    few_values: int = 5
    drifted_share: float = 0.5
    distance_threshold: float = 0.1
    smallest_deviation: float = 0.001

    def __post_init__(self) -> None:
        # Up to this rank, Spark's window group limit keeps only each task's latest rows pre-shuffle.
        _require(1 <= self.buffer_rows <= 1_000, "buffer_rows must be from 1 to 1000")


@dataclass(frozen=True)
class PromotionParams:
    """A candidate must reach ``accuracy_floor`` and score at most ``margin`` below the champion."""

    experiment: str = "flow-classifier"
    accuracy_floor: float = 0.995
    margin: float = 0.0


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds, and how long each condition must hold before its alert fires."""

    error_ratio: float = 0.05
    slow_endpoint: str = "/predict"
    slow_latency_s: float = 2.0
    slow_ratio: float = 0.05
    down_hold_s: int = 60
    drift_hold_s: int = 0
    error_hold_s: int = 120
    latency_hold_s: int = 300


@dataclass(frozen=True)
class NotificationPolicy:
    """Initial delay, update interval and repeat interval for an alert group, in seconds."""

    first_wait_s: int = 30
    update_s: int = 300
    repeat_s: int = 12 * 3600

    def __post_init__(self) -> None:
        _require(self.first_wait_s >= 0, "first_wait_s must not be negative")
        _require(
            self.update_s > 0 and self.repeat_s > 0,
            "update_s and repeat_s must be positive",
        )


@dataclass(frozen=True)
class StreamParams:
    """Trigger and late-data settings for a stream.

    Without ``interval_s``, the stream processes the available files and stops. Without
    ``lateness_s``, all late rows are accepted and state is retained indefinitely. With it, rows
    that far behind the latest event time are quarantined in the tables under ``too_late``, and
    the corresponding state is evicted.
    """

    interval_s: int | None = None
    max_files: int | None = None
    lateness_s: int | None = None


@dataclass(frozen=True)
class Params:
    """Top-level configuration, with one field per parameter file section."""

    prepare: PrepareParams = PrepareParams()
    train: TrainParams = TrainParams()
    serving: ServingParams = ServingParams()
    drift: DriftParams = DriftParams()
    promotion: PromotionParams = PromotionParams()
    alerts: AlertRules = AlertRules()
    notifications: NotificationPolicy = NotificationPolicy()
    stream: StreamParams = StreamParams()


def load_params(path: str) -> Params:
    """Read a TOML file whose tables are named after the fields of `Params`."""
    with open(path, "rb") as file:
        return apply_overrides(Params(), tomllib.load(file))


def apply_overrides(defaults, overrides: dict):
    """Return a copy of ``defaults`` with ``overrides`` applied, recursing into nested dicts."""
    unknown = overrides.keys() - {field.name for field in dataclasses.fields(defaults)}
    _require(
        not unknown,
        f"unknown parameters for {type(defaults).__name__}: {sorted(unknown)}",
    )
    changes = {
        name: (
            apply_overrides(getattr(defaults, name), value)
            if isinstance(value, dict)
            else value
        )
        for name, value in overrides.items()
    }
    return dataclasses.replace(defaults, **changes)
