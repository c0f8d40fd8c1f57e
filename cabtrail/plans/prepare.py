"""The preparation job: raw trip deliveries to cleaned, enriched trips.

Every in-period row flows through one projection chain that carries its
delivered values (as a ``delivered`` struct) and, for each stage, whether the
row passes and why not.  Rows are chosen by the plain tests alone; reasons are
worked out for rejected rows only.  The first stage that rejects a row names its
``reject_stage`` and ``reject_reason``:

1. ``missing``: a required raw value is NULL or NaN (first such column);
2. ``raw_range``: a raw amount is outside its fences or minimum;
3. ``passengers``: ``passenger_count`` is not above 0;
4. ``zone``: a trip end's borough is NULL, ``Unknown``, ``N/A`` or ``EWR``;
5. ``derived_range``: duration, speed or a fare rate is outside its fences
   or minimum, or NULL.

Kept rows are those no stage rejects; the quarantine is the exact complement,
so kept plus quarantined rows always equal the period's rows.  Quartiles of
each cleaning pass are fitted once over the rows that reach it and inlined as
literals, so kept and rejected rows share them.  Lookups are joined by
broadcast (their size is checked), so trip rows are never shuffled.

Trips that pass the first four stages are enriched once and stored in the shared
work folder.  The second pass fits its fences to four columns of that table, and
both kept trips and its rejects are read from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail import functions as fx
from cabtrail import presets as P
from cabtrail.operators.enrich import MAX_BROADCAST_ROWS, join_on_keys, label_zones
from cabtrail.operators.quality import (
    Fence,
    fences_frame,
    fill_missing_optional,
    first_failed_fence,
    fit_fences,
    has_required,
    inside_all,
    missing_required,
)
from cabtrail.operators.relational import excluded_borough_reason, filter_period, in_service_area, rename_columns
from cabtrail.schemas import ENRICHED_TRIP_COLUMNS
from cabtrail.session import new_work_folder
from cabtrail.sources.trips import conform

STAGE = "reject_stage"
REASON = "reject_reason"
DELIVERED = "delivered"


@dataclass(frozen=True)
class PrepareConfig:
    """What a cleaned trip is; the defaults are the standard trip presets."""

    period_start: dt.datetime = P.PERIOD_START
    period_end: dt.datetime = P.PERIOD_END
    multiplier: float = P.IQR_MULTIPLIER
    quartiles: str = "exact"
    accuracy: int | None = None
    zero_iqr: str = "fence"
    raw_required: tuple = tuple(P.RAW_REQUIRED)
    raw_fill: tuple = tuple(P.RAW_FILL)
    raw_rules: tuple = tuple(P.RAW_RULES)
    derived_required: tuple = tuple(P.DERIVED_REQUIRED)
    derived_fill: tuple = tuple(P.DERIVED_FILL)
    derived_rules: tuple = tuple(P.DERIVED_RULES)
    excluded_boroughs: tuple = tuple(P.EXCLUDED_BOROUGHS)
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    fill_value: float = 0.0


# Stages in the order they reject; the first that a row fails names its stage.
STAGES = ("missing", "raw_range", "passengers", "zone", "derived_range", "derived_missing", "derived_passengers")


def _reason_col(stage: str) -> str:
    return f"__reject_{stage}"


def _pass_col(stage: str) -> str:
    return f"__pass_{stage}"


def judge(df: DataFrame, stage: str, passes: Column, reason: Column | None) -> DataFrame:
    """Record whether each row passes a stage and the ``reason`` if it doesn't, NULL for rows that pass."""
    reason = reason if reason is not None else F.lit(None).cast("string")
    return df.withColumns({_pass_col(stage): F.coalesce(passes, F.lit(False)), _reason_col(stage): reason})


RAW_STAGES = ("missing", "raw_range", "passengers", "zone")


def judged_by(df: DataFrame) -> list[str]:
    """The stages whose verdicts the rows carry, in order."""
    return [s for s in STAGES if _pass_col(s) in df.columns]


def passing(df: DataFrame) -> Column:
    """True for rows that pass every stage that has judged them so far."""
    keep = F.lit(True)
    for s in judged_by(df):
        keep = keep & F.col(_pass_col(s))
    return keep


def surviving(df: DataFrame) -> DataFrame:
    """Rows no stage has rejected so far."""
    return df.filter(passing(df))


def with_reject_columns(df: DataFrame) -> DataFrame:
    """Collapse the stages' verdicts into ``reject_stage`` and ``reject_reason``.

    The first reason travels as ``stage:reason``, so that no test is worked out once for the stage and
    again for the reason.
    """
    labels = {s: s.removeprefix("derived_") if s in ("derived_missing", "derived_passengers") else s for s in STAGES}
    reasons = [F.concat(F.lit(f"{labels[s]}:"), F.col(_reason_col(s))) for s in judged_by(df)]
    done = [name(s) for s in judged_by(df) for name in (_pass_col, _reason_col)]
    stage = F.substring_index("__verdict", ":", 1)
    reason = F.substring("__verdict", F.length(stage) + 2, F.length("__verdict"))
    return (
        df.withColumn("__verdict", F.coalesce(*reasons))
        .withColumns({STAGE: stage, REASON: reason})
        .drop("__verdict", *done)
    )


def in_period(trips: DataFrame, cfg: PrepareConfig = PrepareConfig()) -> DataFrame:
    """Raw trips in the declared schema with pickups in the period."""
    return filter_period(conform(trips), "tpep_pickup_datetime", cfg.period_start, cfg.period_end)


def start_tagging(raw: DataFrame) -> DataFrame:
    """Attach the delivered values and empty reject columns to every row."""
    return raw.select(*raw.columns, F.struct(*[F.col(c) for c in raw.columns]).alias(DELIVERED))


def judge_missing(df: DataFrame, stage: str, required: tuple) -> DataFrame:
    return judge(df, stage, has_required(df, required), missing_required(df, required))


def judge_range(df: DataFrame, stage: str, fences: list[Fence]) -> DataFrame:
    return judge(df, stage, inside_all(fences), first_failed_fence(fences))


def judge_passengers(df: DataFrame, stage: str, column: str = "passenger_count") -> DataFrame:
    passes = F.col(column) > 0
    return judge(df, stage, passes, F.when(~F.coalesce(passes, F.lit(False)), F.lit(column)))


def tag_raw_pass(tagged: DataFrame, cfg: PrepareConfig) -> tuple[DataFrame, list[Fence]]:
    """Raw cleaning: missing values, filled fees, raw fences, passengers."""
    tagged = judge_missing(tagged, "missing", cfg.raw_required)
    tagged = fill_missing_optional(tagged, cfg.raw_fill, cfg.fill_value)
    fences = fit_fences(surviving(tagged), cfg.raw_rules, cfg.multiplier, cfg.quartiles, cfg.accuracy, cfg.zero_iqr)
    tagged = judge_range(tagged, "raw_range", fences)
    tagged = judge_passengers(tagged, "passengers")
    return tagged, fences


def standardize(df: DataFrame) -> DataFrame:
    """Raw delivery names to the standard trip vocabulary."""
    return rename_columns(df, P.TRIP_RENAMES)


def enrich_zones(tagged: DataFrame, zones: DataFrame, cfg: PrepareConfig, zone_rows: int | None = None) -> DataFrame:
    """Zone labels for both trip ends, then the borough rule."""
    out = label_zones(
        tagged,
        zones,
        {"pickup_location": "pickup", "dropoff_location": "dropoff"},
        P.ZONE_LABELS,
        cfg.max_broadcast_rows,
        zone_rows,
    )
    served = in_service_area(P.TRIP_BOROUGHS, cfg.excluded_boroughs)
    return judge(out, "zone", served, excluded_borough_reason(P.TRIP_BOROUGHS, cfg.excluded_boroughs))


def add_time_features(df: DataFrame) -> DataFrame:
    """Duration, calendar parts of the pickup, and speed."""
    df = df.withColumns(
        {
            "trip_duration_min": fx.trip_duration_min("start_time", "end_time"),
            "hour_of_day": fx.hour_of_day("start_time"),
            "day_of_week": fx.day_of_week("start_time"),
            "date": fx.trip_date("start_time"),
            "month": fx.trip_month("start_time"),
        }
    )
    return df.withColumn("speed_mph", fx.speed_mph("distance_miles", "trip_duration_min"))


def add_weather(
    df: DataFrame, weather_lookup: DataFrame, cfg: PrepareConfig, weather_rows: int | None = None
) -> DataFrame:
    """The pickup hour's readings by exact date and hour; none gives NULLs."""
    return join_on_keys(
        df,
        weather_lookup,
        ["date", "hour_of_day"],
        ["temperature", "precipitation", "windspeed"],
        cfg.max_broadcast_rows,
        "weather lookup",
        weather_rows,
    )


def prune_columns(df: DataFrame) -> DataFrame:
    """Sum the fees into other_fees; drop lookup keys, codes and fee columns."""
    return df.withColumn("other_fees", fx.other_fees(P.FEE_COLUMNS)).drop(*P.PRUNED_COLUMNS)


def add_model_features(df: DataFrame) -> DataFrame:
    """The ten model features, in order."""
    return df.withColumns(
        {
            "is_weekend": fx.is_weekend("day_of_week"),
            "is_night": fx.is_night("hour_of_day"),
            "is_rush_hour": fx.is_rush_hour("hour_of_day"),
            "tip_percent": fx.tip_percent("tip", "fare"),
            "fare_per_mile": fx.fare_per_mile("fare", "distance_miles"),
            "tipped": fx.tipped("tip"),
            "fare_per_min": fx.fare_per_min("fare", "trip_duration_min"),
            "is_raining": fx.is_raining("precipitation"),
            "bad_weather": fx.bad_weather(
                "precipitation", "windspeed", P.BAD_WEATHER_PRECIPITATION, P.BAD_WEATHER_WINDSPEED
            ),
            "route": fx.route("pickup_zone", "dropoff_zone"),
        }
    )


def tag_derived_pass(tagged: DataFrame, cfg: PrepareConfig) -> tuple[DataFrame, list[Fence]]:
    """Derived cleaning: filled weather, fences of duration, speed and fare rates."""
    tagged = judge_missing(tagged, "derived_missing", cfg.derived_required)
    tagged = fill_missing_optional(tagged, cfg.derived_fill, cfg.fill_value)
    fences = fit_fences(surviving(tagged), cfg.derived_rules, cfg.multiplier, cfg.quartiles, cfg.accuracy, cfg.zero_iqr)
    tagged = judge_range(tagged, "derived_range", fences)
    tagged = judge_passengers(tagged, "derived_passengers")
    return tagged, fences


def enrich(
    judged: DataFrame, weather_lookup: DataFrame, cfg: PrepareConfig, weather_rows: int | None = None
) -> DataFrame:
    """Time features, weather, summed fees and model features of the rows that no stage has rejected so far."""
    reached = surviving(judged)
    marks = [name(s) for s in RAW_STAGES for name in (_pass_col, _reason_col)]
    out = add_weather(add_time_features(reached.drop(*marks)), weather_lookup, cfg, weather_rows)
    return add_model_features(prune_columns(out))


@dataclass
class Preparation:
    """The rows of one preparation run and the fences of both passes.

    ``judged`` holds every in-period row with the verdicts of the raw stages, ``reached`` the enriched
    rows that passed them, with the verdicts of the derived ones (None where only the raw pass ran).
    """

    judged: DataFrame
    reached: DataFrame | None = None
    raw_fences: list[Fence] = field(default_factory=list)
    derived_fences: list[Fence] = field(default_factory=list)

    @property
    def outcomes(self) -> DataFrame:
        """Every in-period row as delivered, with ``reject_stage`` and ``reject_reason`` (NULL if kept)."""
        reached = with_reject_columns(self.reached).select(f"{DELIVERED}.*", STAGE, REASON)
        return self.raw_rejects.unionByName(reached)

    @property
    def trips(self) -> DataFrame:
        """Kept trips: the 33 enriched columns."""
        return surviving(self.reached).select(*ENRICHED_TRIP_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Every rejected in-period row as delivered, with stage and reason."""
        if self.reached is None:
            return self.raw_rejects
        return self.raw_rejects.unionByName(self.derived_rejects.select(f"{DELIVERED}.*", STAGE, REASON))

    @property
    def raw_rejects(self) -> DataFrame:
        """Rejects of the raw-schema stages, as delivered."""
        rejected = self.judged.filter(~passing(self.judged))
        return with_reject_columns(rejected).select(f"{DELIVERED}.*", STAGE, REASON)

    @property
    def derived_rejects(self) -> DataFrame:
        """Rejects of the derived pass in the enriched schema, with the delivered values."""
        rejected = self.reached.filter(~passing(self.reached))
        return with_reject_columns(rejected).select(*ENRICHED_TRIP_COLUMNS, STAGE, REASON, DELIVERED)

    def fences(self):
        """Fences of both passes, one row per ruled column, with the pass name."""
        spark = self.judged.sparkSession
        raw = fences_frame(spark, self.raw_fences).withColumn("pass", F.lit("raw"))
        derived = fences_frame(spark, self.derived_fences).withColumn("pass", F.lit("derived"))
        return raw.unionByName(derived)


def clean_raw(trips: DataFrame, cfg: PrepareConfig = PrepareConfig()) -> Preparation:
    """The raw cleaning pass alone over in-period trips."""
    tagged, fences = tag_raw_pass(start_tagging(in_period(trips, cfg)), cfg)
    return Preparation(tagged, raw_fences=fences)


def enriched_by_raw_pass(
    trips: DataFrame,
    zones: DataFrame,
    weather_lookup: DataFrame,
    cfg: PrepareConfig = PrepareConfig(),
    zone_rows: int | None = None,
) -> tuple[DataFrame, DataFrame, list[Fence]]:
    """All rows with the raw stages' verdicts, those that pass them enriched, and the raw fences."""
    tagged, fences = tag_raw_pass(start_tagging(in_period(trips, cfg)), cfg)
    judged = enrich_zones(standardize(tagged), zones, cfg, zone_rows)
    return judged, enrich(judged, weather_lookup, cfg), fences


def prepare(
    trips: DataFrame,
    zones: DataFrame,
    weather_lookup: DataFrame,
    cfg: PrepareConfig = PrepareConfig(),
    zone_rows: int | None = None,
    keep_delivered: bool = True,
) -> Preparation:
    """Run both cleaning passes and the enrichment; fits fences, returns lazy frames.

    ``zone_rows`` is the row count of an already validated zone lookup.  Without ``keep_delivered``
    only the kept trips and the raw rejects can be asked for, and unused columns are never read.
    """
    judged, reached, raw_fences = enriched_by_raw_pass(trips, zones, weather_lookup, cfg, zone_rows)
    if not keep_delivered:
        reached = reached.drop(DELIVERED)
    stored, derived_fences = tag_derived_pass(store(reached, "reached_trips"), cfg)
    return Preparation(judged, stored, raw_fences, derived_fences)


def store(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new shared work folder and read back."""
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bounds_only(rules) -> list[Fence]:
    """Fences that apply only a rule's own minimum and maximum (no quartiles)."""
    inf = float("inf")
    return [Fence(r.column, float("nan"), float("nan"), float("nan"), -inf, inf, r.min, r.max) for r in rules]


def shared_out(trips: DataFrame) -> DataFrame:
    """The same rows spread over all tasks, however few of them can read the delivered files.

    A monthly file may be one block that a single task reads.  Spark tests rows before it moves them, and
    enriches them afterwards: as one step, the generated code would be too long for the Java compiler.
    """
    places = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    if trips.isStreaming:
        return trips.repartition(trips.sparkSession.sparkContext.defaultParallelism, *places)
    return trips.repartition(*places)


def prepare_with_fences(
    trips: DataFrame,
    zones: DataFrame,
    weather_lookup: DataFrame,
    raw_fences: list[Fence],
    derived_fences: list[Fence],
    cfg: PrepareConfig = PrepareConfig(),
    zone_rows: int | None = None,
    weather_rows: int | None = None,
) -> Preparation:
    """All stages of ``prepare`` with fences that are already known.

    Every row is judged by itself, with no aggregate over the trips, so this runs on a stream
    or a part of the deliveries as well as on a table, and a row's fate never depends on other rows.
    """
    tagged = start_tagging(shared_out(in_period(trips, cfg)))
    tagged = judge_missing(tagged, "missing", cfg.raw_required)
    tagged = fill_missing_optional(tagged, cfg.raw_fill, cfg.fill_value)
    tagged = judge_range(tagged, "raw_range", raw_fences)
    tagged = judge_passengers(tagged, "passengers")
    judged = enrich_zones(standardize(tagged), zones, cfg, zone_rows)
    out = enrich(judged, weather_lookup, cfg, weather_rows)
    out = judge_missing(out, "derived_missing", cfg.derived_required)
    out = fill_missing_optional(out, cfg.derived_fill, cfg.fill_value)
    out = judge_range(out, "derived_range", derived_fences)
    out = judge_passengers(out, "derived_passengers")
    return Preparation(judged, out, raw_fences, derived_fences)


def prepare_rowwise(
    trips: DataFrame,
    zones: DataFrame,
    weather_lookup: DataFrame,
    cfg: PrepareConfig = PrepareConfig(),
    zone_rows: int | None = None,
    weather_rows: int | None = None,
) -> Preparation:
    """The stages of ``prepare`` with each rule's own minimum and maximum instead of quartile fences."""
    raw, derived = bounds_only(cfg.raw_rules), bounds_only(cfg.derived_rules)
    out = prepare_with_fences(trips, zones, weather_lookup, raw, derived, cfg, zone_rows, weather_rows)
    return Preparation(out.judged, out.reached)


SAVED_FENCES = (
    "pass string, place int, column string, q1 double, q3 double, iqr double, lower double, upper double, "
    "min_bound double, max_bound double"
)


def save_fences(spark: SparkSession, prep: Preparation, path: str) -> None:
    """Write the fences of both passes to ``path``, so that later deliveries are judged by the same ones."""
    rows = [
        {"pass": name, "place": i, **asdict(fence)}
        for name, fences in (("raw", prep.raw_fences), ("derived", prep.derived_fences))
        for i, fence in enumerate(fences)
    ]
    rows = [{k: float(v) if isinstance(v, int) and k != "place" else v for k, v in r.items()} for r in rows]
    spark.createDataFrame(rows, SAVED_FENCES).coalesce(1).write.mode("overwrite").parquet(path)


def load_fences(spark: SparkSession, path: str) -> tuple[list[Fence], list[Fence]]:
    """The fences of the raw and of the derived pass that ``save_fences`` wrote."""
    rows = sorted(spark.read.schema(SAVED_FENCES).parquet(path).collect(), key=lambda r: r.place)
    names = [f.name for f in fields(Fence)]
    raw, derived = ([Fence(**{n: r[n] for n in names}) for r in rows if r["pass"] == kind] for kind in ("raw", "derived"))
    return raw, derived


@dataclass(frozen=True)
class PreparationOutputs:
    trips: str
    raw_rejects: str
    derived_rejects: str
    fences: str


def outputs_under(root: str) -> PreparationOutputs:
    return PreparationOutputs(
        f"{root}/enriched_trips", f"{root}/rejects_raw", f"{root}/rejects_derived", f"{root}/fences"
    )


def write_rejects(prep: Preparation, out: PreparationOutputs) -> None:
    """Overwrite both reject tables."""
    # Whatever the session's mode: stages that reject nothing this time must not keep their old rejects.
    whole = {"partitionOverwriteMode": "static"}
    prep.raw_rejects.write.mode("overwrite").options(**whole).partitionBy(STAGE).parquet(out.raw_rejects)
    prep.derived_rejects.write.mode("overwrite").parquet(out.derived_rejects)


def write_preparation(prep: Preparation, root: str, partition_by_date: bool = False) -> PreparationOutputs:
    """Overwrite the enriched table, both reject tables and the fences under ``root``.

    Kept trips and the derived rejects come from the stored, enriched rows; the raw rejects are one more
    scan of the input.
    """
    out = outputs_under(root)
    writer = prep.trips.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by_date:
        writer = writer.partitionBy("date")
    writer.parquet(out.trips)
    write_rejects(prep, out)
    prep.fences().coalesce(1).write.mode("overwrite").parquet(out.fences)
    return out

