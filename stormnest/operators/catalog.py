"""Product catalog: what files exist, what should exist, and whether a segment is ready.

Keys that the file system keeps in names (project, variant, segment, domain,
run, valid time) become columns parsed with regular expressions, so matching
expected products to listed files is an equi-join rather than a directory
walk per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions import timefmt as tf
from stormnest.operators.calendar import assign_to_segments, parse_cases, segments

# File signatures of readable containers: HDF5 (netCDF-4), classic netCDF v1 and v2.
VALID_SIGNATURES = ("89484446", "43444601", "43444602")

TRIAL_RUN = "exp110"
PRODUCTION_RUN = "exp111"

_SEG_DIR = r"^/data/([^/]+)/seg(\d+)_([^/]+)/"
_RUN_DIR = r"^/data/([^/]+)/runs/\1-([^/]+)-segment(\d+)-\d{8}T\d{4}Z-([^/]+)/"
_INPUT_DIR = r"^/data/driving/([^/]+)/NESTING/"


def _name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _nullif_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def _input_time(name: Column) -> Column:
    """Sixth ``_`` token of an input name without ``.nc``, read as yyyyMMddTHHmm then ``00Z``."""
    token = F.regexp_replace(F.get(F.split(name, "_"), 5), r"\.nc$", "")
    return F.try_to_timestamp(token, F.lit("yyyyMMdd'T'HHmm'00Z'"))


def parse_paths(product_files: DataFrame) -> DataFrame:
    """Kind and path keys of every listed file (no case lookup yet)."""
    p = F.col("path")
    name = _name(p)
    in_run = p.rlike(_RUN_DIR)
    kind = (
        F.when(name.startswith("lam_input_IC_"), "ic_input")
         .when(name.startswith("lam_input_BC_"), "bc_input")
         .when(in_run & name.rlike(r"_DOM0\d_ML_\d{8}T\d{6}Z\.nc$"), "state")
         .when(name.contains("_mask_"), "mask")
         .when(name.endswith("_DOM01_lbc.nc"), "boundary_grid")
         .when(name.startswith("sfcpar_"), "surface")
         .when(name.endswith("_DOM01.nc"), "grid")
         .when(name.rlike(r"^\d{8}T\d{4}Z_DOM0\d_ini\.nc$"), "ic")
         .when(name.rlike(r"^\d{8}T\d{4}Z_DOM0\d_warmini\.nc$"), "warm")
         .when(p.rlike(r"/lbc/(.*/)?\d{8}T\d{6}Z_lbc\.nc$"), "bc")
         .otherwise("other")
    )
    project = F.coalesce(_nullif_empty(F.regexp_extract(p, _SEG_DIR, 1)),
                         _nullif_empty(F.regexp_extract(p, _RUN_DIR, 1)))
    variant = F.coalesce(_nullif_empty(F.regexp_extract(p, _SEG_DIR, 3)),
                         _nullif_empty(F.regexp_extract(p, _RUN_DIR, 2)))
    seg = F.coalesce(_nullif_empty(F.regexp_extract(p, _SEG_DIR, 2)),
                     _nullif_empty(F.regexp_extract(p, _RUN_DIR, 3))).cast("int")
    dom = F.coalesce(_nullif_empty(F.regexp_extract(name, r"_dom(\d+)", 1)),
                     _nullif_empty(F.regexp_extract(name, r"DOM0(\d)", 1))).cast("int")
    short_ts = F.try_to_timestamp(F.regexp_extract(name, r"^(\d{8}T\d{4}Z)_", 1), F.lit(tf.LABEL_SHORT))
    long_ts = F.try_to_timestamp(F.regexp_extract(name, r"(\d{8}T\d{6}Z)(_lbc)?\.nc$", 1),
                                 F.lit(tf.LABEL_LONG))
    df = product_files.select("path", "size_bytes", "head_hex", "modified_at", kind.alias("kind"))
    is_input = F.col("kind").isin("ic_input", "bc_input")
    return df.select(
        "*",
        F.when(~is_input, project).alias("project"),
        F.when(~is_input, variant).alias("variant"),
        F.when(~is_input, seg).alias("segment"),
        F.when(~is_input, dom).alias("domain"),
        F.when(F.col("kind") == "state", F.regexp_extract(p, _RUN_DIR, 4)).alias("run"),
        F.when(is_input, _input_time(name))
         .when(F.col("kind").isin("ic", "warm"), short_ts)
         .when(F.col("kind").isin("bc", "state"), long_ts)
         .alias("ts"),
        p.rlike(r"/(old|retry)/").alias("nested"),
        F.when(is_input, F.regexp_extract(p, _INPUT_DIR, 1)).alias("expname"),
    )


def scan_catalog(product_files: DataFrame, storm_cases: DataFrame) -> DataFrame:
    """One row per listed file with its kind and case keys, from the listing alone."""
    parsed = parse_paths(product_files)
    cases = storm_cases.select("case_id", "project", "variant")
    return parsed.join(cases, on=["project", "variant"], how="left").select(
        "path", "kind", "case_id", "segment", "domain", "run", "ts", "nested", "size_bytes")


def segment_dir(project: Column, segment: Column, variant: Column) -> Column:
    return F.format_string("/data/%s/seg%02d_%s/", project, segment, variant)


def product_names(storm_cases: DataFrame) -> DataFrame:
    """Expected product paths of every case, segment and domain."""
    seg = segments(parse_cases(storm_cases)).withColumn("segment", F.col("segment").cast("int"))
    seg = seg.withColumn("dir", segment_dir(F.col("project"), F.col("segment"), F.col("variant")))
    seg = seg.withColumn("label_short", tf.label(F.col("start_ts"), tf.LABEL_SHORT))
    kk = F.format_string("%02d", F.col("segment"))
    per_domain = seg.select("*", F.explode(F.sequence(F.lit(1), F.col("nests"))).alias("domain")) \
        .filter(F.col("nests") >= 1)
    d = F.col("domain")
    no_ts = F.lit(None).cast("timestamp")
    spec = F.array(
        F.struct(F.lit("mask").alias("kind"),
                 F.format_string("%s_mask_%s_seg%s_dom%d", "project", "expname", kk, d).alias("name")),
        F.struct(F.lit("grid").alias("kind"),
                 F.format_string("%s-seg%s_dom%d_DOM01.nc", "project", kk, d).alias("name")),
        F.struct(F.lit("surface").alias("kind"),
                 F.format_string("sfcpar_%s-seg%s_dom%d_DOM01_tiles.nc", "project", kk, d).alias("name")),
        F.struct(F.lit("ic").alias("kind"),
                 F.format_string("%s_DOM0%d_ini.nc", "label_short", d).alias("name")),
        F.struct(F.lit("warm").alias("kind"),
                 F.when(F.col("segment") > F.col("first_segment"),
                        F.format_string("%s_DOM0%d_warmini.nc", "label_short", d)).alias("name")),
    )
    dom_rows = per_domain.select("case_id", "segment", "domain", "dir", F.inline(spec)) \
        .filter(F.col("name").isNotNull())
    dom_rows = dom_rows.select(
        "case_id", "segment", "domain", "kind", no_ts.alias("ts"),
        F.concat("dir", F.when(F.col("kind") == "mask", F.concat("name", F.lit(".nc")))
                 .otherwise(F.col("name"))).alias("path"))
    bgrid = seg.select(
        "case_id", "segment", F.lit(1).alias("domain"), F.lit("boundary_grid").alias("kind"),
        no_ts.alias("ts"),
        F.concat("dir", F.format_string("%s-seg%s_dom1_DOM01_lbc.nc", "project", kk)).alias("path"),
    ).filter(F.col("nests") >= 1)
    hours = seg.select("case_id", "segment", "dir", "nests",
                       F.explode(whole_hours(F.col("start_ts"), F.col("end_ts"))).alias("ts"))
    bc = hours.filter(F.col("nests") >= 1).select(
        "case_id", "segment", F.lit(1).alias("domain"), F.lit("bc").alias("kind"), "ts",
        F.concat("dir", F.lit("lbc/"), tf.label(F.col("ts"), tf.LABEL_LONG), F.lit("_lbc.nc")).alias("path"),
    )
    return dom_rows.unionByName(bgrid).unionByName(bc)


def whole_hours(start: Column, end: Column) -> Column:
    """Every whole hour h with start <= h <= end (empty when there is none)."""
    trunc = F.date_trunc("HOUR", start)
    first = F.when(trunc == start, start).otherwise(F.timestamp_add("HOUR", F.lit(1), trunc))
    return F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 1 HOUR"))) \
        .otherwise(F.array().cast("array<timestamp>"))


def file_status(size_bytes: Column, head_hex: Column) -> Column:
    ok = (size_bytes > 0) & head_hex.isNotNull() & head_hex.isin(*VALID_SIGNATURES)
    return F.when(F.coalesce(ok, F.lit(False)), "valid").otherwise("unreadable")


def _message(status: Column, size_bytes: Column, head_hex: Column) -> Column:
    return (
        F.when(status == "valid", F.lit(None).cast("string"))
         .when(status == "missing", F.lit("file not found"))
         .when(F.coalesce(size_bytes, F.lit(0)) == 0, F.lit("file is empty"))
         .when(head_hex.isNull(), F.lit("no file signature"))
         .otherwise(F.concat(F.lit("not a netCDF/HDF5 container, signature "), head_hex))
    )


def probe_products(product_files: DataFrame, storm_cases: DataFrame) -> DataFrame:
    """Missing, unreadable or valid for every listed or expected file, from size and signature."""
    listed = product_files.select("path", "size_bytes", "head_hex")
    expected = product_names(storm_cases).select("path").distinct()
    all_paths = listed.join(expected, on="path", how="full")
    is_listed = F.col("size_bytes").isNotNull()
    status = F.when(~is_listed, "missing").otherwise(file_status(F.col("size_bytes"), F.col("head_hex")))
    out = all_paths.withColumn("status", status)
    return out.select("path", "status", _message(F.col("status"), F.col("size_bytes"), F.col("head_hex"))
                      .alias("message"))


def match_initial(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """The driving initial-state file stamped exactly at each segment start."""
    seg = segments(parse_cases(storm_cases))
    expected = seg.select(
        "case_id", F.col("segment").cast("int").alias("segment"), "start_ts",
        F.format_string("/data/driving/%s/NESTING/lam_input_IC_DOM02_ML_%s00Z.nc", F.col("expname"),
                        F.date_format("start_ts", "yyyyMMdd'T'HHmm")).alias("expected"),
    )
    listed = product_files.select(F.col("path").alias("expected"), F.lit(True).alias("found"))
    j = expected.join(listed, on="expected", how="left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return j.select("case_id", "segment", "start_ts",
                    F.when(found, F.col("expected")).alias("path"), found.alias("found"))


def driving_boundary_files(product_files: DataFrame) -> DataFrame:
    """Listed driving boundary snapshots with a parseable time (expname, path, ts)."""
    pat = r"^/data/driving/([^/]+)/NESTING/lam_input_BC_DOM02_ML_[^/]*\.nc$"
    p = F.col("path")
    return product_files.filter(p.rlike(pat)).select(
        F.regexp_extract(p, pat, 1).alias("expname"), "path", _input_time(_name(p)).alias("ts"),
    ).filter(F.col("ts").isNotNull())


def match_boundary(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """Driving boundary snapshots inside each segment's closed window, in path order."""
    cases = parse_cases(storm_cases)
    files = driving_boundary_files(product_files)
    hits = assign_to_segments(files, cases, "expname", "ts", padded=False)
    w = Window.partitionBy("case_id", "segment").orderBy("path")
    hits = hits.select("case_id", "segment", "path", "ts", F.row_number().over(w).alias("ordinal"))
    cal = segments(cases).select("case_id", F.col("segment").cast("int").alias("segment"))
    return cal.join(hits, on=["case_id", "segment"], how="left").select(
        "case_id", "segment", "path", "ts", F.col("ordinal").cast("int").alias("ordinal"))


# Keys and candidates -------------------------------------------------------------

KEY = ["case_id", "segment", "domain", "kind", "run", "ts"]


def expected_keys(storm_cases: DataFrame) -> DataFrame:
    """Expected product keys: every product name, plus trial and production states."""
    names = product_names(storm_cases).select(
        "case_id", "segment", "domain", "kind", F.lit(None).cast("string").alias("run"), "ts")
    seg = segments(parse_cases(storm_cases))
    doms = seg.select("case_id", F.col("segment").cast("int").alias("segment"), "start_ts", "end_ts",
                      F.explode(F.sequence(F.lit(1), F.col("nests"))).alias("domain")) \
        .filter(F.col("nests") >= 1)
    states = doms.select(
        "case_id", "segment", "domain", F.lit("state").alias("kind"),
        F.inline(F.array(
            F.struct(F.lit(TRIAL_RUN).alias("run"), F.col("start_ts").alias("ts")),
            F.struct(F.lit(PRODUCTION_RUN).alias("run"), F.col("end_ts").alias("ts")),
        )),
    )
    return names.unionByName(states)


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, on=cond, how=how).drop(*["_r_" + k for k in keys])


def as_expected_key(catalog: DataFrame) -> DataFrame:
    """Listed files keyed the way expected products are named.

    Expected names give boundary files domain 1 (the domain they drive) and
    leave the time of initial and warm-start files unset (the segment folder
    fixes it), while a listing reads no domain from a boundary file name and
    reads the label of an initial file as its time. Aligning the two lets
    every listed file meet its expected key.
    """
    kind = F.col("kind")
    return catalog.withColumn(
        "domain", F.when(kind == "bc", F.coalesce(F.col("domain"), F.lit(1))).otherwise(F.col("domain"))
    ).withColumn(
        "ts", F.when(kind.isin("ic", "warm"), F.lit(None).cast("timestamp")).otherwise(F.col("ts")))


def resolve_unique(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """Exactly one listed file per expected key (0), none (1) or several (2), with candidates."""
    keys = expected_keys(storm_cases).distinct()
    cat = as_expected_key(scan_catalog(product_files, storm_cases)).select(*KEY, "path")
    cand = _null_safe_join(keys, cat, KEY, "left")
    agg = cand.groupBy(*KEY).agg(F.sort_array(F.collect_list("path")).alias("candidates"))
    n = F.size("candidates")
    return agg.select(*KEY, F.when(n == 1, 0).when(n == 0, 1).otherwise(2).alias("status"), "candidates")


def first_match(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """The smallest candidate path per expected key, flagging keys that had a choice."""
    keys = expected_keys(storm_cases).distinct()
    cat = as_expected_key(scan_catalog(product_files, storm_cases)).select(*KEY, "path")
    cand = _null_safe_join(keys, cat, KEY, "inner")
    return cand.groupBy(*KEY).agg(F.min("path").alias("path"), (F.count("path") > 1).alias("warning"))


def pair_segments(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """Per segment k and domain: the previous production state and mesh, the current trial state and mesh."""
    pairs = paired_inputs(storm_cases, product_files)
    return pairs.drop(*[c for c in pairs.columns if c.endswith("_status")])


def paired_inputs(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """``pair_segments`` with the status of each input: ``found``, ``missing`` or ``ambiguous``."""
    res = resolve_unique(storm_cases, product_files)
    single = res.select(*KEY, F.when(F.col("status") == 0, F.get(F.col("candidates"), 0)).alias("path"),
                        F.element_at(F.array(*map(F.lit, ("found", "missing", "ambiguous"))),
                                     F.col("status") + 1).alias("status"))
    seg = segments(parse_cases(storm_cases)).select(
        "case_id", F.col("segment").cast("int").alias("segment"), "start_ts", "end_ts", "nests",
        "first_segment")
    prev = seg.select("case_id", (F.col("segment") + 1).alias("segment"),
                      F.col("end_ts").alias("prev_end_ts"))
    pairs = seg.filter(F.col("segment") > F.col("first_segment")) \
        .join(prev, on=["case_id", "segment"], how="inner")
    pairs = pairs.select("*", F.explode(F.sequence(F.lit(1), F.col("nests"))).alias("domain")) \
        .filter(F.col("nests") >= 1)

    def pick(kind, run, seg_offset, ts_col, alias):
        s = single.filter(F.col("kind") == kind)
        s = s.filter(F.col("run") == run) if run else s.filter(F.col("run").isNull())
        s = s.select("case_id", (F.col("segment") + F.lit(seg_offset)).alias("segment"), "domain",
                     F.col("ts").alias("_ts_" + alias), F.col("path").alias(alias),
                     F.col("status").alias(alias + "_status"))
        return s, ts_col

    out = pairs
    for kind, run, off, ts_col, alias in [
        ("state", PRODUCTION_RUN, 1, "prev_end_ts", "prev_state"),
        ("grid", None, 1, None, "prev_grid"),
        ("state", TRIAL_RUN, 0, "start_ts", "background"),
        ("grid", None, 0, None, "grid"),
    ]:
        s, tcol = pick(kind, run, off, ts_col, alias)
        cond = ["case_id", "segment", "domain"]
        if tcol is None:
            s = s.filter(F.col("_ts_" + alias).isNull()).drop("_ts_" + alias)
            out = out.join(s, on=cond, how="left")
        else:
            out = out.join(s.withColumnRenamed("_ts_" + alias, tcol), on=cond + [tcol], how="left")
    complete = (F.col("prev_state").isNotNull() & F.col("prev_grid").isNotNull()
                & F.col("background").isNotNull() & F.col("grid").isNotNull())
    inputs = ["prev_state", "prev_grid", "background", "grid"]
    status = [F.coalesce(f"{c}_status", F.lit("missing")).alias(f"{c}_status") for c in inputs]
    return out.select("case_id", "segment", "domain", *inputs, complete.alias("complete"), *status)


def domain_coverage(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """Whether none, some or all domains have a trial-run state at each segment start."""
    seg = segments(parse_cases(storm_cases)).select(
        "case_id", F.col("segment").cast("int").alias("segment"), "start_ts", "nests")
    cat = scan_catalog(product_files, storm_cases).filter(
        (F.col("kind") == "state") & (F.col("run") == TRIAL_RUN))
    present = cat.select("case_id", "segment", F.col("ts").alias("start_ts"), "domain").distinct()
    j = seg.join(present, on=["case_id", "segment", "start_ts"], how="left")
    agg = j.groupBy("case_id", "segment", "nests").agg(
        F.collect_set("domain").alias("present"))
    missing = F.array_sort(F.array_except(
        F.when(F.col("nests") >= 1, F.sequence(F.lit(1), F.col("nests"))).otherwise(F.array().cast("array<int>")),
        F.col("present")))
    out = agg.select("case_id", "segment", "nests", missing.alias("missing_domains"))
    n_missing = F.size("missing_domains")
    coverage = F.when(n_missing == 0, "all").when(n_missing == F.col("nests"), "none").otherwise("some")
    return out.select("case_id", "segment", coverage.alias("coverage"), "missing_domains")


# Audit ---------------------------------------------------------------------------

def audit_products(storm_cases: DataFrame, product_files: DataFrame) -> DataFrame:
    """Status of each expected product of a segment: grid, surface and ic per domain, every bc file."""
    names = product_names(storm_cases).filter(F.col("kind").isin("grid", "surface", "ic"))
    listed = product_files.select("path", "size_bytes", "head_hex")
    per_dom = names.join(listed, on="path", how="left").select(
        "case_id", "segment", "kind", "domain", "path",
        F.when(F.col("size_bytes").isNull(), "missing")
         .otherwise(file_status(F.col("size_bytes"), F.col("head_hex"))).alias("status"))
    pat = r"^/data/([^/]+)/seg(\d+)_([^/]+)/lbc/(\d[^/]*_lbc\.nc)$"
    p = F.col("path")
    bc_files = product_files.filter(p.rlike(pat)).select(
        F.regexp_extract(p, pat, 1).alias("project"),
        F.regexp_extract(p, pat, 2).cast("int").alias("segment"),
        F.regexp_extract(p, pat, 3).alias("variant"),
        "path", file_status(F.col("size_bytes"), F.col("head_hex")).alias("status"))
    seg = segments(parse_cases(storm_cases)).select(
        "case_id", "project", "variant", F.col("segment").cast("int").alias("segment"))
    bc = seg.join(bc_files, on=["project", "variant", "segment"], how="left").select(
        "case_id", "segment", F.lit("bc").alias("kind"), F.lit(None).cast("int").alias("domain"), "path",
        F.coalesce(F.col("status"), F.lit("missing")).alias("status"))
    out = per_dom.unionByName(bc)
    return out.withColumn("valid", F.col("status") == "valid")


def audit_summary(audit: DataFrame) -> DataFrame:
    """Valid, invalid and total counts per segment and kind, and per segment (kind NULL)."""
    r = audit.rollup("case_id", "segment", "kind").agg(
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.grouping_id().alias("_g"),
    ).filter(F.col("_g") <= 1).filter(F.col("case_id").isNotNull() & F.col("segment").isNotNull())
    return r.select("case_id", "segment", "kind", F.col("valid").cast("bigint").alias("valid"),
                    F.col("invalid").cast("bigint").alias("invalid"),
                    (F.col("valid") + F.col("invalid")).cast("bigint").alias("total"))


def readiness(storm_cases: DataFrame, audit: DataFrame, summary: DataFrame) -> DataFrame:
    """Gate code per segment (0 ready, 2 invalid products, 3 too few) and boundary hours lacking a file."""
    cases = parse_cases(storm_cases)
    overall = summary.filter(F.col("kind").isNull()).select("case_id", "segment", "valid", "invalid")
    seg = segments(cases).select("case_id", F.col("segment").cast("int").alias("segment"), "start_ts",
                                 "end_ts", "reinit_hours", "nests")
    required = (F.bround(F.col("reinit_hours"), 0).cast("int") + F.lit(1) + F.lit(3) * F.col("nests"))
    g = seg.join(overall, on=["case_id", "segment"], how="inner").withColumn("required", required)
    code = F.when(F.col("invalid") > 0, 2).when(F.col("valid") < F.col("required"), 3).otherwise(0)
    hours = seg.select("case_id", "segment", F.explode(whole_hours(F.col("start_ts"), F.col("end_ts"))).alias("hour"))
    bc_ok = audit.filter((F.col("kind") == "bc") & F.col("valid")).select(
        "case_id", "segment",
        F.try_to_timestamp(F.regexp_extract("path", r"(\d{8}T\d{6}Z)_lbc\.nc$", 1),
                           F.lit(tf.LABEL_LONG)).alias("hour")).distinct()
    missing = hours.join(bc_ok, on=["case_id", "segment", "hour"], how="left_anti") \
        .groupBy("case_id", "segment").agg(F.array_sort(F.collect_list("hour")).alias("missing_hours"))
    out = g.join(missing, on=["case_id", "segment"], how="left")
    return out.select(
        "case_id", "segment", "valid", "invalid", F.col("required").cast("int").alias("required"),
        code.cast("int").alias("code"),
        F.coalesce(F.col("missing_hours"), F.array().cast("array<timestamp>")).alias("missing_hours"))
