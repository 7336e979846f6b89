"""Site configuration: layered config files, validation and resolved values.

``site_settings`` holds one row per setting line of the config files: the
base file ``_config.yml`` and per-environment override files
``_config.<env>.yml``.  Its size is bounded by the number of config lines,
so values the other jobs need (page size, exclude list, scoped defaults,
collections) are resolved once here and passed into their plans as
literals.
"""

from __future__ import annotations

import logging
import re
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.text import is_blank, trim_ws
from pressroom.sources import SiteTables

BASE_FILE = "_config.yml"
ENVIRONMENTS = ("dev", "prod")

log = logging.getLogger(__name__)


def override_file(env: str) -> str:
    return f"_config.{env}.yml"


def resolve(settings: DataFrame, envs: tuple[str, ...] = ENVIRONMENTS) -> DataFrame:
    """Effective settings per environment.

    For each (env, key) the override file beats the base file and, within a
    file, the later line wins.  Keys compare as written.  Null and empty
    values are kept and still override.
    """
    spark = settings.sparkSession
    env_files = spark.createDataFrame(
        [(env, BASE_FILE, 0) for env in envs] + [(env, override_file(env), 1) for env in envs],
        "env string, file string, priority int",
    )
    layered = settings.join(F.broadcast(env_files), "file")
    best = layered.groupBy("env", "key").agg(
        F.max(F.struct("priority", "line_no", "value", "file")).alias("w")
    )
    return best.select("env", "key", F.col("w.value").alias("value"), F.col("w.file").alias("source_file"))


def validate(settings: DataFrame) -> DataFrame:
    """Setting lines that would break or mislead a build, one row per problem."""
    folded = F.lower(trim_ws("key"))
    variants = settings.groupBy(folded.alias("_fk")).agg(F.count_distinct("key").alias("_nk"))
    s = settings.withColumn("_fk", folded).join(variants, "_fk", "left")
    tkey = trim_ws("key")
    checks = {
        "key_variant": F.col("_nk") > 1,
        "empty_value": F.col("value").isNull() | is_blank("value"),
        "not_integer": (tkey == "paginate") & F.coalesce(~F.col("value").rlike(r"^[0-9]+$"), F.lit(True)),
        "untrimmed": F.coalesce(F.col("value") != trim_ws("value"), F.lit(False)),
        "not_boolean": (tkey.isin("future", "show_drafts") | tkey.endswith(".output"))
        & ~F.coalesce(F.col("value").isin("true", "false"), F.lit(False)),
    }
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (
        s.select("setting_id", "file", "key", F.explode(F.array_compact(problems)).alias("problem"))
    )


class SiteConfigError(ValueError):
    """Raised when a strict build finds problems in the config files."""


def enforce(problems: DataFrame, strict: bool = False) -> DataFrame:
    """Warn about (or, when ``strict``, refuse) a config with problems.

    Only a bounded sample of problem rows is brought to the driver for the
    message; the full list stays a DataFrame.
    """
    sample = problems.limit(20).collect()
    if sample:
        text = "; ".join(f"{r['file']}:{r['key']!r} {r['problem']}" for r in sample)
        if strict:
            raise SiteConfigError(f"site config problems: {text}")
        warnings.warn(f"site config problems: {text}", stacklevel=2)
        log.warning("site config problems: %s", text)
    return problems


# ---- resolved values for other jobs -------------------------------------------------


def base_values(settings: DataFrame) -> dict[str, str | None]:
    """Values of the base config file, later lines winning (keys as written)."""
    rows = (
        settings.where(F.col("file") == BASE_FILE)
        .groupBy("key")
        .agg(F.max(F.struct("line_no", "value")).alias("w"))
        .select("key", F.col("w.value").alias("value"))
        .collect()
    )
    return {r["key"]: r["value"] for r in rows}


def list_setting(values: dict[str, str | None], name: str) -> list[str]:
    """Items of a list setting written as ``name[0]``, ``name[1]``, ..."""
    pat = re.compile(re.escape(name) + r"\[(\d+)\]$")
    items = sorted((int(m.group(1)), v) for k, v in values.items() if (m := pat.match(k)) and v is not None)
    return [v for _, v in items]


def int_setting(values: dict[str, str | None], key: str, default: int) -> int:
    v = values.get(key)
    return int(v) if v is not None and v.strip().isdigit() else default


def collections(values: dict[str, str | None]) -> dict[str, bool]:
    """Configured collections and whether each is rendered (``collections.<name>.output``)."""
    out = {}
    for k, v in values.items():
        m = re.match(r"^collections\.([^.]+)\.output$", k)
        if m:
            out[m.group(1)] = (v or "").strip().lower() == "true"
    return out


def scoped_defaults(values: dict[str, str | None]) -> list[tuple[int, str | None, str, str | None]]:
    """Front matter defaults as (index, scope path or None for a type scope, field, value)."""
    scopes: dict[int, str | None] = {}
    typed: set[int] = set()
    fields: list[tuple[int, str, str | None]] = []
    for k, v in values.items():
        if m := re.match(r"^defaults\[(\d+)\]\.scope\.path$", k):
            scopes[int(m.group(1))] = v if v is not None else ""
        elif m := re.match(r"^defaults\[(\d+)\]\.scope\.type$", k):
            typed.add(int(m.group(1)))
        elif m := re.match(r"^defaults\[(\d+)\]\.values\.(.+)$", k):
            fields.append((int(m.group(1)), m.group(2), v))
    out = []
    for i, field, v in fields:
        if i in scopes and i not in typed:
            out.append((i, scopes[i], field, v))
    return sorted(out)


# ---- jobs ----------------------------------------------------------------------------


def resolve_site_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective settings for the dev and prod environments."""
    return resolve(SiteTables(spark, base_dir).site_settings)


def validate_site_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Config lines with problems; a build warns when any are found."""
    return enforce(validate(SiteTables(spark, base_dir).site_settings))
