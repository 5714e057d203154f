"""Extract-to-timeline jobs and the reports built on the timeline.

Each job takes the folder holding the tables (``data_dir``) and returns a lazy
DataFrame; ``*_job`` variants also write their outputs and return counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.text import age_band_code, code_shape as shape_of, parse_timestamp, strip_ws
from carepath.operators.codes import MISSING_DIAGNOSIS, annotate_codes, code_dimension, flatten_hierarchy as flatten
from carepath.operators.dims import bounded_broadcast
from carepath.operators.ranking import dense_rank_values
from carepath.operators.timeline import OUTPATIENT_CARE, build_timeline as timeline_of, ingest
from carepath.operators.timeline import timeline_counts
from carepath.session import cut_lineage
from carepath.sources.sinks import write_csv, write_parquet
from carepath.sources.stages import stage
from carepath.sources.tables import read_table, table_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episode_rows")


def _tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_tree")


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled timeline of the extract in ``data_dir``, as a stage table.

    Built once per set of input files (and library version) and read by every
    job downstream of the timeline."""
    return stage(spark, "timeline", [table_path(data_dir, "episode_rows"), table_path(data_dir, "code_tree")],
                 lambda: timeline_of(_rows(spark, data_dir), _tree(spark, data_dir)))


# ---------------------------------------------------------------- ingest, timeline

def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a pseudonym, a dense patient id and an age-band code."""
    return ingest(_rows(spark, data_dir))


def ingest_extracts_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    df = ingest_extracts(spark, data_dir)
    write_parquet(df, out_path, sort_within=["row_key"])
    return {"rows": spark.read.parquet(out_path).count()}


def build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, merge, map codes, number visits and flag 30-day readmissions.

    The timeline is written once as a stage table (see ``timeline``) and read
    back, so every later job over the same extract reads it instead of
    rebuilding it."""
    return timeline(spark, data_dir)


def build_timeline_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write the timeline (sorted by patient and start within files) and report counts."""
    rows = _rows(spark, data_dir)
    tl = timeline_of(rows, _tree(spark, data_dir))
    write_parquet(tl, out_path, sort_within=["person_id", "start"])
    return timeline_counts(rows, spark.read.parquet(out_path))


# ---------------------------------------------------------------- timeline reports

def readmission_rate_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, readmissions and readmission rate per urgency (null is a group)."""
    return (timeline(spark, data_dir).groupBy("urgency")
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.sum("readmission").cast("long").alias("readmissions"))
            .withColumn("rate", F.col("readmissions") / F.col("episodes")))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode, readmission and patient counts: all episodes and without outpatients."""
    tl = timeline(spark, data_dir)
    inpatient = ~F.col("care").eqNullSafe(F.lit(OUTPATIENT_CARE))

    def cohort(name, cond):
        return F.struct(
            F.lit(name).alias("cohort"),
            F.count_if(cond).alias("episodes"),
            F.count_if(cond & (F.col("readmission") == 1)).alias("readmitted"),
            F.count_distinct(F.when(cond, F.col("patient_id"))).alias("patients"))

    out = tl.select(F.explode(F.array(cohort("all", F.lit(True)),
                                      cohort("no_outpatient", inpatient))).alias("c")).select("c.*")
    return out.select("cohort", "episodes", "readmitted",
                      (F.col("episodes") - F.col("readmitted")).alias("not_readmitted"), "patients")


def readmission_by_chapter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission counts and rates per main-diagnosis chapter and start year."""
    return (timeline(spark, data_dir)
            .groupBy("main_chapter", F.year("start").alias("start_year"))
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.sum("readmission").cast("long").alias("readmissions"))
            .withColumn("rate", F.col("readmissions") / F.col("episodes")))


def department_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and start year: episodes, patients, readmissions, mean stay."""
    return (timeline(spark, data_dir)
            .groupBy("department", F.year("start").alias("start_year"))
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.sum("readmission").cast("long").alias("readmissions"),
                 F.avg("stay_hours").alias("mean_stay_hours")))


def _visits(tl: DataFrame) -> DataFrame:
    return tl.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))


def visit_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of episodes per patient: moments, exact percentiles, extremes.

    ``percentile`` is exact (linear interpolation) and keeps one counter per
    distinct visit count, which stays small however many patients there are.
    """
    v = _visits(timeline(spark, data_dir))
    ps = F.percentile("visits", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.95, 0.99)]))
    out = v.agg(F.count(F.lit(1)).alias("patients"), F.avg("visits").alias("mean"),
                F.stddev_samp("visits").alias("std"), F.min("visits").alias("min"),
                ps.alias("_p"), F.max("visits").alias("max"))
    return out.select("patients", "mean", "std", "min",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95", "p99"])],
                      "max")


def visit_mean_interval(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Mean episodes per patient with a normal confidence interval."""
    v = _visits(timeline(spark, data_dir))
    out = v.agg(F.count(F.lit(1)).alias("n"), F.avg("visits").alias("mean"),
                F.stddev_samp("visits").alias("std"))
    half = F.lit(z) * F.col("std") / F.sqrt(F.col("n"))
    return out.select("n", "mean", "std", (F.col("mean") - half).alias("lower"),
                      (F.col("mean") + half).alias("upper"))


def visit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per visit count, one bin for every count 1..max, empty bins included."""
    counts = _visits(timeline(spark, data_dir)).groupBy("visits").agg(F.count(F.lit(1)).alias("patients"))
    bins = spark.range(1, 1 + (counts.agg(F.max("visits")).first()[0] or 0)).withColumnRenamed("id", "visits")
    return (bins.join(counts, "visits", "left")
            .select(F.col("visits").cast("long"), F.coalesce("patients", F.lit(0)).cast("long").alias("patients")))


def approx_visit_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of episodes per patient from a mergeable sketch (rank error 1/accuracy)."""
    ps = [0.25, 0.5, 0.75, 0.95, 0.99]
    v = _visits(timeline(spark, data_dir))
    est = v.agg(F.percentile_approx("visits", F.array(*[F.lit(p) for p in ps]), accuracy).alias("e"))
    return est.select(F.posexplode("e").alias("i", "visits_at")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("visits_at").cast("long"))


def approx_distinct_patients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per department and start year from HyperLogLog++ sketches."""
    return (timeline(spark, data_dir)
            .groupBy("department", F.year("start").alias("start_year"))
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.approx_count_distinct("patient_id", rsd).alias("_est"))
            .select("department", "start_year", "episodes",
                    F.least(F.col("_est"), F.col("episodes")).cast("long").alias("patients_est")))


def approx_stay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile stay per care level from quantile sketches."""
    q = F.percentile_approx("stay_hours", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (timeline(spark, data_dir).groupBy("care")
            .agg(F.count(F.lit(1)).alias("episodes"), q.alias("q"))
            .select("care", "episodes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# ---------------------------------------------------------------- codes

def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code hierarchy as a lookup dimension: depth, chapter, outermost block."""
    return flatten(_tree(spark, data_dir))


def _code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).groupBy("main_code").agg(F.count(F.lit(1)).alias("rows"))


def main_code_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw main code with its row count and chapter title."""
    dim = code_dimension(_tree(spark, data_dir))
    out = annotate_codes(_code_counts(spark, data_dir), "main_code", dim, "m_", want=("chapter",))
    return out.select("main_code", "rows", F.col("m_chapter").alias("chapter"))


def main_code_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw main code with its row count, block range and block label."""
    dim = code_dimension(_tree(spark, data_dir))
    out = annotate_codes(_code_counts(spark, data_dir), "main_code", dim, "m_",
                         want=("block", "block_label"))
    return out.select("main_code", "rows", F.col("m_block").alias("block"),
                      F.col("m_block_label").alias("block_label"))


def secondary_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secondary-diagnosis token with its count, chapter and kept chapter name."""
    tokens = (_rows(spark, data_dir).where(F.col("secondary_text").isNotNull())
              .select(F.explode(F.split("secondary_text", " ", -1)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    dim = code_dimension(_tree(spark, data_dir))
    out = annotate_codes(tokens, "token", dim, "t_", want=("chapter", "kept_as"))
    return out.select("token", "occurrences", F.col("t_chapter").alias("chapter"),
                      F.col("t_kept_as").alias("kept_as"))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each secondary chapter accompanies each main chapter, and how much more than by chance.

    An episode's secondary codes come from all of its extract rows; words and numbers in
    them are left out, and so are episodes without a main diagnosis."""
    episodes = (timeline(spark, data_dir).where(~F.col("main_chapter").eqNullSafe(F.lit(MISSING_DIAGNOSIS)))
                .select("person_id", "start", "main_chapter"))
    codes = F.filter(F.split("secondary_text", " ", -1), lambda t: (F.length(t) <= 5) & t.rlike("^[A-Za-z][0-9]{2}"))
    tokens = _rows(spark, data_dir).select("person_id", parse_timestamp("start_text").alias("start"), F.explode(codes).alias("token"))
    known = cut_lineage(annotate_codes(tokens.select("token").distinct(), "token", code_dimension(_tree(spark, data_dir)), "secondary_", want=("chapter",))
                        .where("secondary_chapter is not null"))
    # Chapters are long texts, so numbers stand for them where whole tables are shuffled.
    secondary, main = (cut_lineage(dense_rank_values(df, column, number)) for df, column, number in
                       ((known, "secondary_chapter", "_secondary"), (episodes, "main_chapter", "_main")))
    numbers = known.join(secondary, "secondary_chapter").select("token", "_secondary")
    chapters = (tokens.join(bounded_broadcast(numbers), "token").select("person_id", "start", "_secondary")
                .repartition("person_id", "start").distinct())
    pairs = (episodes.join(bounded_broadcast(main), "main_chapter").select("person_id", "start", "_main")
             .join(chapters, ["person_id", "start"]).groupBy("_main", "_secondary").agg(F.count(F.lit(1)).alias("episodes"))
             .join(main, "_main").join(secondary, "_secondary").drop("_main", "_secondary")
             .withColumn("with_secondary", F.sum("episodes").over(Window.partitionBy("secondary_chapter"))))
    mains = episodes.groupBy(F.col("main_chapter").alias("main")).agg(F.count(F.lit(1)).alias("with_main"))
    share = F.col("episodes") / F.col("with_main")
    return (pairs.join(mains, F.col("main_chapter").eqNullSafe(F.col("main")))
            .crossJoin(F.broadcast(mains.agg(F.sum("with_main").alias("n"))))
            .select("main_chapter", "secondary_chapter", "episodes", share.alias("share"),
                    (share / (F.col("with_secondary") / F.col("n"))).alias("lift")))


def code_block_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline episodes with the block range and block label of the main code."""
    tree = _tree(spark, data_dir)
    tl = timeline(spark, data_dir).select("person_id", "start", "main_code")
    out = annotate_codes(tl, "main_code", code_dimension(tree), "m_", want=("block", "block_label"))
    return out.select("person_id", "start", "main_code", F.col("m_block").alias("main_block"),
                      F.col("m_block_label").alias("block_label"))


def code_block_annotation_job(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Export the annotated timeline as gzip CSV with a header row."""
    return write_csv(code_block_annotation(spark, data_dir), out_path, compression="gzip")


# ---------------------------------------------------------------- datasets

READMISSION_FEATURES = ["patient_id", "row_key", "care", "department", "urgency", "sex", "patients",
                        "age_band", "secondary_text", "secondary_chapters", "main_chapter",
                        "stay_hours", "visit"]

DIAGNOSIS_FEATURES = ["patient_id", "row_key", "care", "department", "urgency", "sex", "patients",
                      "age_band", "secondary_chapters", "stay_hours", "visit", "readmission"]


def readmission_rows(tl: DataFrame) -> DataFrame:
    return tl.select(*READMISSION_FEATURES, F.col("readmission").alias("label"))


def readmission_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabular 30-day readmission rows: episode features and label, keyed by row_key."""
    return readmission_rows(timeline(spark, data_dir))


def without_outpatients(df: DataFrame) -> DataFrame:
    """Rows whose care is not exactly the outpatient level (null care stays)."""
    return df.where(~F.col("care").eqNullSafe(F.lit(OUTPATIENT_CARE)))


def readmission_dataset_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    ds = readmission_dataset(spark, data_dir)
    write_parquet(ds, f"{out_path}/all")
    write_parquet(without_outpatients(spark.read.parquet(f"{out_path}/all")), f"{out_path}/no_outpatient")
    c = spark.read.parquet(f"{out_path}/no_outpatient").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("label").alias("readmitted")).first()
    return {"episodes": c["episodes"], "readmitted": c["readmitted"] or 0,
            "not_readmitted": c["episodes"] - (c["readmitted"] or 0)}


def diagnosis_rows(tl: DataFrame, min_count: int = 1001) -> DataFrame:
    rows = tl.select(*DIAGNOSIS_FEATURES, F.col("main_chapter").alias("label"))
    complete = rows.na.drop(how="any")
    sizes = complete.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    # Labels are fewer than rows by ``min_count``, so that they go to the rows.
    return complete.join(F.broadcast(sizes.select("label")), "label", "left_semi").select(*DIAGNOSIS_FEATURES, "label")


def diagnosis_dataset(spark: SparkSession, data_dir: str, min_count: int = 1001) -> DataFrame:
    """Complete episodes of chapters with at least ``min_count`` such episodes."""
    return diagnosis_rows(timeline(spark, data_dir), min_count)


# ---------------------------------------------------------------- extract checks

QUALITY_CHECKS = ["person_missing", "start_unreadable", "end_unreadable", "end_before_start",
                  "main_code_missing", "main_code_unknown", "sex_invalid", "age_band_invalid",
                  "repeated_row", "multi_row_episode"]


def row_checks(rows: DataFrame, tree: DataFrame) -> DataFrame:
    """Per-row quality flags that need no other row."""
    dim = code_dimension(tree)
    start = parse_timestamp("start_text")
    end = parse_timestamp("end_text")
    sex = F.upper(strip_ws("sex"))
    df = rows.withColumn("_start", start).withColumn("_end", end)
    df = annotate_codes(df, "main_code", dim, "q_", want=("missing", "known"))
    return df.withColumns({
        "person_missing": F.col("person_id").isNull(),
        "start_unreadable": F.col("_start").isNull(),
        "end_unreadable": F.col("_end").isNull(),
        "end_before_start": F.coalesce(F.col("_end") < F.col("_start"), F.lit(False)),
        "main_code_missing": F.col("q_missing"),
        "main_code_unknown": ~F.col("q_missing") & ~F.col("q_known"),
        "sex_invalid": ~F.coalesce(sex.isin("M", "K"), F.lit(False)),
        "age_band_invalid": age_band_code("age_band") == -1,
    })


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each quality check of the raw extract (a row may fail several)."""
    rows = _rows(spark, data_dir)
    flags = row_checks(rows, _tree(spark, data_dir))
    single = flags.agg(*[F.count_if(F.col(c)).alias(c) for c in QUALITY_CHECKS[:8]])
    others = [c for c in rows.columns if c not in ("row_key", "sheet_row")]
    repeated = (rows.groupBy(*others).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_row")))
    multi = (flags.where(F.col("person_id").isNotNull() & F.col("_start").isNotNull())
             .groupBy("person_id", "_start").agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
                  .alias("multi_row_episode")))
    wide = single.crossJoin(repeated).crossJoin(multi)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
                                for c in QUALITY_CHECKS]))
    return wide.select(stack.alias("s")).select("s.*")


def quarantine_rows(rows: DataFrame, tree: DataFrame) -> DataFrame:
    """Rows that cannot become episodes (no pseudonym or unreadable start), with
    the names of the per-row checks they fail."""
    flags = row_checks(rows, tree)
    failed = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in QUALITY_CHECKS[:8]]),
                      lambda x: x.isNotNull())
    return (flags.where(F.col("person_missing") | F.col("start_unreadable"))
            .select(*rows.columns, failed.alias("failed_checks")))


def extract_quality_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    rows, tree = _rows(spark, data_dir), _tree(spark, data_dir)
    write_parquet(quarantine_rows(rows, tree), f"{out_path}/quarantine")
    write_parquet(extract_quality_report(spark, data_dir).coalesce(1), f"{out_path}/report")
    return spark.read.parquet(f"{out_path}/report")


def extract_prefix(spark: SparkSession, data_dir: str, n: int = 20000) -> DataFrame:
    """The ``n`` rows with the smallest row_key, for short trial runs.

    A quantile sketch finds a row_key cut-off holding at least ``n`` rows, so
    the ordered limit runs on about ``n`` rows rather than on every partition's
    top ``n``; the cut-off filter also prunes Parquet row groups.
    """
    rows = _rows(spark, data_dir)
    total = rows.count()
    if total <= n:
        return rows
    frac = min(1.0, n / total * 1.05 + 0.001)
    while True:
        cut = rows.agg(F.percentile_approx("row_key", F.lit(frac), 100_000).alias("c")).first()["c"]
        head = rows.where(F.col("row_key") <= cut)
        if frac >= 1.0 or head.count() >= n:
            break
        frac = min(1.0, frac * 1.5)
    return head.orderBy("row_key").limit(n)


def code_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which typed main codes, secondary tokens and hierarchy codes look like diagnosis codes."""
    rows, tree = _rows(spark, data_dir), read_table(spark, data_dir, "code_tree")
    text = lambda source, c: (F.lit(source).alias("source"), c.alias("text"))
    texts = (rows.select(*text("main", F.col("main_code")))
             .union(rows.select(*text("secondary", F.explode(F.split("secondary_text", " ", -1)))))
             .union(tree.select(*text("tree", F.col("code")))))
    uses = texts.where("text is not null").groupBy("source", "text").agg(F.count(F.lit(1)).alias("uses"))
    return uses.withColumns(shape_of("text"))


def nights_census(stays: DataFrame) -> DataFrame:
    """(department, night, episodes, patients) of ``stays`` (department, person_id, first, last): their first and last nights.

    Nights are counted by where stays begin and end, so a long stay is no more work than a short one."""
    # What each stay adds to the nights that its patient has in the department already; equal first nights are one.
    earlier = Window.partitionBy("department", "person_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    present = (stays.groupBy("department", "person_id", "first").agg(F.max("last").alias("last"))
               .withColumn("_known", F.max("last").over(earlier))
               .select("department", F.greatest("first", F.date_add("_known", 1)).alias("first"), "last").where("first <= last"))

    def changes(spans: DataFrame, episodes: int, patients: int) -> DataFrame:
        ends = F.array(F.struct(F.col("first").alias("night"), F.lit(1).alias("by")), F.struct(F.date_add("last", 1).alias("night"), F.lit(-1).alias("by")))
        return (spans.select("department", F.explode(ends).alias("end"))
                .select("department", "end.night", (F.col("end.by") * episodes).alias("episodes"), (F.col("end.by") * patients).alias("patients")))

    so_far = Window.partitionBy("department").orderBy("night")
    counts = (changes(stays, 1, 0).union(changes(present, 0, 1)).groupBy("department", "night")
              .agg(F.sum("episodes").alias("episodes"), F.sum("patients").alias("patients"))
              .select("department", "night", F.lead("night").over(so_far).alias("_next"),
                      *(F.sum(c).over(so_far).alias(c) for c in ("episodes", "patients"))))
    return (counts.where("episodes > 0")
            .select("department", F.explode(F.sequence("night", F.date_sub("_next", 1))).alias("night"), "episodes", "patients"))


def department_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes and patients that stay overnight in each department, night by night.

    A stay covers every midnight strictly between its start and its end."""
    last = F.date_sub(F.to_date(F.col("end") - F.expr("interval 1 microsecond")), 1)
    stays = timeline(spark, data_dir).where("end > start").select("department", "person_id", F.to_date("start").alias("first"), last.alias("last"))
    return nights_census(stays.where("first <= last"))
