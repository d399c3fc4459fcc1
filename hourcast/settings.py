"""Configuration for operation counting and forecast models."""

import json
from dataclasses import asdict, dataclass, replace

BY_SERIES = ("series_id",)

CALENDAR_FIELDS = ("weekend", "year", "quarter", "month", "week", "weekday", "hour")

# Seasonal profile quantiles, keyed by column suffix.
PROFILE_QUANTILES = {
    "median": 0.5,
    "q25": 0.25,
    "q75": 0.75,
    "q2": 0.02,
    "q98": 0.98,
    "q1": 0.01,
    "q99": 0.99,
}
PROFILE_STATISTICS = ("count", "mean", *PROFILE_QUANTILES)

# Window in which late-arriving records can still update an hourly fact.
LOOKBACK_HOURS = 24

LOSSES = ("squared", "absolute", "quantile")

# Leaf indices are 16-bit, which is enough for one leaf per day over 179 years.
MAX_DEPTH = 16


def _validate_choices(values: tuple, allowed: tuple, label: str) -> None:
    unknown = [value for value in values if value not in allowed]
    if unknown:
        raise ValueError(f"unknown {label} {unknown}; choose from {list(allowed)}")


@dataclass(frozen=True)
class CountingRule:
    """Filter for counted operations: the code must be in `codes` and the parent in `category`."""

    codes: tuple[int, ...] = (2, 3, 17)
    category: int = 3


@dataclass(frozen=True)
class OutlierRule:
    """Facts more than `width` interquartile ranges outside their group's quartiles are outliers.

    `group_by` lists the calendar fields used to group comparable hours, and `statistic` is the
    profile statistic that replaces an outlier.
    """

    group_by: tuple[str, ...] = ("weekend", "month", "hour")
    width: float = 1.5
    statistic: str = "median"

    def __post_init__(self) -> None:
        _validate_choices(self.group_by, CALENDAR_FIELDS, "calendar field")
        _validate_choices((self.statistic,), PROFILE_STATISTICS, "statistic")


@dataclass(frozen=True)
class ForecastSpec:
    """Input features and prediction horizons of a forecast.

    A forecast starts at an *origin* and covers `horizons` hours. Its features are the `lags` hourly
    values before the origin, the origin's `calendar` fields and, if `rolling` > 1, the mean and
    standard deviation over the preceding `rolling` hours. `origin_hour=None` makes every hour an
    origin. Calendar fields listed in `categorical` are treated as unordered categories.
    """

    lags: int = 24
    horizons: int = 24
    origin_hour: int | None = 0
    rolling: int = 0
    calendar: tuple[str, ...] = ("weekend", "month", "weekday", "hour")
    categorical: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if min(self.lags, self.horizons) < 0 or self.history_hours + self.horizons == 0:
            raise ValueError("lags and horizons cannot be negative or both zero")
        _validate_choices((self.origin_hour,), (None, *range(24)), "origin hour")
        _validate_choices(self.calendar, CALENDAR_FIELDS, "calendar field")
        cyclic_fields = tuple(name for name in self.calendar if name != "year")
        _validate_choices(self.categorical, cyclic_fields, "categorical field")

    @property
    def rolling_columns(self) -> tuple[str, ...]:
        return ("rolling_mean", "rolling_std") if self.rolling > 1 else ()

    @property
    def history_hours(self) -> int:
        """Number of consecutive hours of history required before an origin."""
        return max(self.lags, self.rolling if self.rolling_columns else 0)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted trees.

    `loss` selects the statistic to predict: the mean (`squared`), the median (`absolute`), which is
    robust to spikes, or the given `quantile`. The remaining parameters limit overfitting.
    `leaf_shrinkage` regularizes leaf values as if each leaf had that many extra zero-residual rows,
    and leaves with fewer than `min_leaf_rows` rows make no update. `row_share` and `feature_share`
    are the row and feature subsampling fractions per tree.
    """

    tree_depth: int = 6
    iterations: int = 100
    learning_rate: float = 0.03
    seed: int = 25
    loss: str = "squared"
    quantile: float = 0.5
    leaf_shrinkage: float = 1.0
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0

    def __post_init__(self) -> None:
        _validate_choices((self.loss,), LOSSES, "loss")
        if not (
            0 < self.quantile < 1
            and 0 < self.row_share <= 1
            and 0 < self.feature_share <= 1
        ):
            raise ValueError("the quantile and the shares must lie between 0 and 1")
        if self.leaf_shrinkage < 0 or self.min_leaf_rows < 1:
            raise ValueError("shrinkage cannot be negative, and a leaf needs a row")

    @property
    def level(self) -> float | None:
        """Target quantile of the loss, or None for squared loss."""
        return {"absolute": 0.5, "quantile": self.quantile}.get(self.loss)


@dataclass(frozen=True)
class SearchGrid:
    """Hyperparameter grid for monthly tuning: all combinations of depth and iteration count."""

    tree_depths: tuple[int, ...] = (2, 4, 6)
    iterations: tuple[int, ...] = (200, 400, 600, 800, 1000, 1200)


@dataclass(frozen=True)
class Recipe:
    """Full forecasting pipeline configuration, stored with each published model.

    `clean` enables outlier replacement; `rounding` is `floor` or `half_even`.
    """

    shape: ForecastSpec = ForecastSpec()
    outliers: OutlierRule = OutlierRule()
    boosting: BoostingParams = BoostingParams()
    clean: bool = True
    rounding: str = "floor"

    def __post_init__(self) -> None:
        _validate_choices((self.rounding,), ("floor", "half_even"), "rounding")

    def prepares_like(self, other: "Recipe") -> bool:
        """Return whether both recipes use the same pre- and postprocessing, ignoring `boosting`."""
        return replace(other, boosting=self.boosting) == self

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        """Parse a recipe from JSON, using defaults for missing fields."""
        fields = json.loads(text, object_hook=_lists_to_tuples)
        sections = {
            "shape": ForecastSpec,
            "outliers": OutlierRule,
            "boosting": BoostingParams,
        }
        parsed = {
            name: section(**fields.get(name, {})) for name, section in sections.items()
        }
        return cls(**{**fields, **parsed})


def _lists_to_tuples(fields: dict) -> dict:
    return {name: tuple(v) if isinstance(v, list) else v for name, v in fields.items()}
