"""Training-set jobs: named trips to features, windows, splits and evaluations.

All of them start from the named trip table of the pre-processing job,
written once per run and read back, and cut windows from each trip's own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import features as FE
from wakeline.operators import neural as N
from wakeline.plans.preprocessing import named_trips
from wakeline.session import cut_lineage, run_dir, table_path
from wakeline.sources.library import FOLDER_KEY, Model, by_destination, load_model, read_model_params

WINDOW = 10
MOTION = ("x", "y", "sog", "cos_cog", "sin_cog")
LIB_PAST = 11
LIB_FUTURE = 50
BACKTEST_MINUTES = 10
KEY = ["imo", "start_time", "start_step"]


def named_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(named_trips(spark, data_dir))


def _save(df: DataFrame, name: str) -> str:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def _trip_model_rows(trips: DataFrame, model: Model, with_length: bool) -> DataFrame:
    """Trips with origin/destination codes and (optionally) scaled length from a fitted model."""
    oc = N.code_of(F.col("start_loc_name"), model.vocab["origin"])
    dc = N.code_of(F.col("stop_loc_name"), model.vocab["destination"])
    s_len = N.scale_length(F.col("length").cast("double"), model) if with_length else F.lit(None).cast("double")
    return trips.select("*", oc.alias("origin_code"), dc.alias("destination_code"), s_len.alias("s_length"),
                        FE.split_column().alias("split"))


# ---------------------------------------------------------------- features

def dynamic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.dynamic_features(named_trip_rows(spark, data_dir))


def encode_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.encode_course(FE.dynamic_features(named_trip_rows(spark, data_dir)))


def scale_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = named_trip_rows(spark, data_dir)
    steps = FE.dynamic_features(trips)
    scaler = FE.fit_min_max(steps, ["x", "y"])
    _save(scaler.to_df(spark), "position_scaler")
    return FE.scale_dynamic(steps, scaler)


def scale_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = named_trip_rows(spark, data_dir)
    scaler = FE.fit_length_scaler(trips)
    _save(scaler.to_df(spark), "length_scaler")
    return FE.scale_continuous(trips, scaler)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = named_trip_rows(spark, data_dir)
    vocab = spark.read.parquet(_save(FE.fit_vocabulary(trips), "vocabulary"))
    return FE.encode_categories(trips, vocab).select("imo", "start_time", "origin_code", "destination_code")


def embedding_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.embedding_sizes(FE.fit_vocabulary(named_trip_rows(spark, data_dir)))


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.split_trips(named_trip_rows(spark, data_dir))


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = named_trip_rows(spark, data_dir)
    return FE.sliding_windows(trips, FE.projected_path(trips), WINDOW)


def supervised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = named_trip_rows(spark, data_dir)
    return FE.supervised_windows(trips, FE.projected_path(trips), WINDOW, 1)


def _static(trips: DataFrame) -> tuple[DataFrame, FE.MinMax, DataFrame]:
    vocab = FE.fit_vocabulary(trips)
    length = FE.fit_length_scaler(trips)
    coded = FE.encode_categories(trips, vocab)
    coded = coded.withColumn("s_length", length.scale(F.col("length").cast("double"), 0))
    return coded, length, vocab


def attach_static(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = named_trip_rows(spark, data_dir)
    coded, _, _ = _static(trips)
    keep = ["origin_code", "destination_code", "s_length"]
    return FE.supervised_windows(coded, FE.projected_path(coded), WINDOW, 1, keep=keep).select(
        *KEY, "x", "y", *keep)


def training_windows(trips: DataFrame) -> tuple[DataFrame, FE.MinMax, FE.MinMax, DataFrame]:
    """The supervised training set (W = 10, O = 1) with its fitted scalers and vocabulary."""
    coded, length, vocab = _static(trips)
    pos = FE.fit_path_scaler(trips)
    coded = coded.withColumn("split", FE.split_column())
    keep = ["split", "origin_code", "destination_code", "s_length"]
    w = FE.supervised_windows(coded, FE.scaled_path(FE.projected_path(coded), pos), WINDOW, 1, keep=keep)
    w = w.select(*KEY, "split", "x", "y", F.array("origin_code", "destination_code").alias("x_cat"),
                 F.array("s_length").alias("x_cont"))
    return w, pos, length, vocab


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, coded, split windows; scalers, vocabulary and windows written as tables."""
    windows, pos, length, vocab = training_windows(named_trip_rows(spark, data_dir))
    _save(pos.to_df(spark), "position_scaler")
    _save(length.to_df(spark), "length_scaler")
    _save(vocab, "vocabulary")
    path = run_dir(spark, "training_windows")
    windows.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*KEY, "split", "x", "y", "x_cat", "x_cont")


def scaled_motion(trips: DataFrame, features: tuple[str, ...] = MOTION, categories: tuple[str, ...] = ("mmsi",),
                  numbers: tuple[str, ...] = ("length",), past: int = WINDOW, future: int = 10) -> tuple[DataFrame, FE.MinMax]:
    """Windows of chosen step features, with codes and scaled numbers of their trip, and the features' scaler.

    The fitted scalers and code tables are written as tables of their own.
    """
    spark = trips.sparkSession
    steps = FE.fit_min_max(FE.encode_course(FE.dynamic_features(trips)), list(features))
    scaler = FE.fit_min_max(trips.select(*[F.col(c).cast("double") for c in numbers]), list(numbers))
    _save(steps.to_df(spark), "step_scaler")
    _save(scaler.to_df(spark), "number_scaler")
    coded = trips.withColumns({
        "split": FE.split_column(),
        "x_cont": F.array(*[scaler.scale(F.col(c).cast("double"), i) for i, c in enumerate(numbers)])})
    for c in categories:
        codes = spark.read.parquet(_save(FE.fit_codes(trips, c), f"codes_{c}"))
        coded = coded.join(codes.toDF(c, f"_{c}"), c)
    coded = coded.withColumn("x_cat", F.array(*[f"_{c}" for c in categories]))
    return FE.supervised_windows(coded, FE.step_values(features, steps), past, future, keep=["split", "x_cat", "x_cont"]), steps


def motion_windows(trips: DataFrame, **chosen) -> DataFrame:
    """The windows of :func:`scaled_motion` alone."""
    return scaled_motion(trips, **chosen)[0]


def prepare_motion_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten past and ten future steps of position, speed and course, coded by vessel; written by split."""
    path = run_dir(spark, "motion_windows")
    motion_windows(named_trip_rows(spark, data_dir)).write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*KEY, "split", "x", "y", "x_cat", "x_cont")


def minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    windows, _, _, _ = training_windows(named_trip_rows(spark, data_dir))
    return FE.minibatches(windows.select(*KEY, "split")).select(*KEY, "split", "batch_no", "batch_pos")


def library_entries(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """11 past and 50 next minutes for every position of every named trip."""
    keep = keep or []
    w = FE.supervised_windows(trips, FE.projected_path(trips), LIB_PAST, LIB_FUTURE, keep=["stop_loc_name", *keep])
    return w.select(*KEY, F.col("stop_loc_name").alias("destination"), F.col("x").alias("src"), F.col("y").alias("trg"), *keep)


def build_route_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library entries of every named trip, stored by destination."""
    lib = library_entries(named_trip_rows(spark, data_dir))
    path = run_dir(spark, "built_route_library")
    by_destination(lib).write.partitionBy(FOLDER_KEY).parquet(path)
    return spark.read.parquet(path).select(*KEY, "destination", "src", "trg")


# ---------------------------------------------------------------- fixed-network evaluation

def load_fixed_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    return load_model(read_model_params(spark, table_path(data_dir, "model_params")), name)


def _windows_scored_for(trips: DataFrame, model: Model, with_length: bool, horizon: int) -> DataFrame:
    rows = _trip_model_rows(trips, model, with_length)
    rows = rows.filter(F.col("origin_code").isNotNull() & F.col("destination_code").isNotNull())
    keep = ["split", "origin_code", "destination_code", "s_length"]
    path = N.scale_points(FE.projected_path(rows), model)
    if horizon:
        return FE.supervised_windows(rows, path, WINDOW, horizon, keep=keep)
    return FE.sliding_windows(rows, path, WINDOW, keep=keep)


def window_errors(trips: DataFrame, model: Model) -> DataFrame:
    """Autoencoder reconstruction error of every sliding window of every trip."""
    return N.autoencode(_windows_scored_for(trips, model, False, 0), model, [*KEY, "split"], window_col="x")


def evaluate_reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    errs = window_errors(named_trip_rows(spark, data_dir), load_fixed_model(spark, data_dir, N.AUTOENCODER))
    return errs.groupBy("split").agg(F.count("*").alias("n_windows"), F.avg("error").alias("mse"))


def _val_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    errs = window_errors(named_trip_rows(spark, data_dir), load_fixed_model(spark, data_dir, N.AUTOENCODER))
    return errs.filter(F.col("split") == "val")


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-th smallest validation error with k = ceil(0.995 n): an exact order statistic."""
    return kth_smallest(cut_lineage(_val_errors(spark, data_dir)), 995, 1000)


#: Few enough rows to sort at once.
SORT_ROWS = 10_000
#: Accuracy of the quantiles between which a rank is sought: they miss it by no more than 1/QUANTILES of the rows.
QUANTILES = 10_000


def kth_smallest(errs: DataFrame, num: int, den: int) -> DataFrame:
    """Row (n, threshold): the k-th smallest error, k = ceil(n num / den), without sorting all.

    k is computed in integers, so it is exact for every n. Approximate quantiles
    on both sides of rank k leave a small share of the rows; counting tells how
    many lie below. This repeats until few rows are left to sort, so neither
    extreme values nor ties bring many rows into one task. No errors give no row.
    """
    errs = errs.select(F.col("error").cast("double").alias("error")).filter("error IS NOT NULL")
    n = errs.count()
    rank, left, value = -(-n * num // den), n, None
    while left > SORT_ROWS and value is None:
        share = [min(max(rank / left + side * 2 / QUANTILES, 0.0), 1.0) for side in (-1, 1)]
        low, high = errs.agg(F.percentile_approx("error", share, QUANTILES).alias("q")).first()["q"]
        at = F.col("error")
        below, to_low, to_high, all_high = errs.agg(*[F.count_if(c) for c in (at < low, at <= low, at < high, at <= high)]).first()
        if below < rank <= to_low:
            value = low
        elif to_high < rank <= all_high:
            value = high
        elif rank <= below:
            errs, left = errs.filter(at < low), below
        elif rank > all_high:
            errs, left, rank = errs.filter(at > high), left - all_high, rank - all_high
        else:
            errs, left, rank = errs.filter((at > low) & (at < high)), to_high - to_low, rank - to_low
    if n and value is None:
        value = errs.orderBy("error").limit(rank).agg(F.max("error")).first()[0]
    return errs.sparkSession.createDataFrame([(n, value)] if n else [], "n long, threshold double")


def approx_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 99.5th percentile (rank within 0.001 n) in one aggregate pass."""
    errs = _val_errors(spark, data_dir)
    return errs.agg(F.count("*").cast("bigint").alias("n"),
                    F.percentile_approx("error", 0.995, 10000).alias("threshold")).filter(F.col("n") > 0)


def evaluate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_fixed_model(spark, data_dir, N.FORECASTER)
    w = _windows_scored_for(named_trip_rows(spark, data_dir), model, True, 1).withColumn("target", F.col("y")[0])
    pred = N.forecast(w, model, ["split", "target"], 1, window_col="x")
    err = ((F.col("next")[0] - F.col("target")[0]) ** 2 + (F.col("next")[1] - F.col("target")[1]) ** 2) / 2.0
    return pred.groupBy("split").agg(F.count("*").alias("n_windows"), F.avg(err).alias("mse"))


def nn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error in metres by minutes ahead of 10-minute rollouts on test trips."""
    model = load_fixed_model(spark, data_dir, N.FORECASTER)
    trips = named_trip_rows(spark, data_dir).filter(FE.split_column() == "test")
    w = _windows_scored_for(trips, model, True, BACKTEST_MINUTES).withColumn("truth", F.flatten("y"))
    pred = N.forecast(w, model, ["truth"], BACKTEST_MINUTES, window_col="x")
    metres = N.unscale_points(F.col("pred"), model)
    truth = N.unscale_points(N.flat_to_points(F.col("truth")), model)
    z = pred.select(metres.alias("p"), truth.alias("t")).select(F.posexplode(F.arrays_zip("p", "t")).alias("i", "z"))
    d = F.sqrt((F.col("z.p")[0] - F.col("z.t")[0]) ** 2 + (F.col("z.p")[1] - F.col("z.t")[1]) ** 2)
    return z.groupBy((F.col("i") + 1).cast("int").alias("minute")).agg(
        F.count("*").alias("n_windows"), F.avg(d).alias("mean_err_m"))

