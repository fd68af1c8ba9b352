"""Session helpers: the shared storage folder and a session builder for command-line runs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}

# Layout version of stored tables and models: bumped whenever a stored table's
# columns or meaning change, so a newer build never reads an older layout.
STORAGE_VERSION = 1

INPUT_TABLES = ("offer_catalog", "account_profiles", "offer_events")


def _conf_value(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.conf.get(key, None)
        except Exception:
            value = None
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Folder for stored tables, stream checkpoints and model files.

    It is the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a private folder of its own, so
    a cluster job never writes to a machine-local path.
    """
    root = _conf_value(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="offerlens-")
        sc.setCheckpointDir(folder)
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


def dataset_key(source_dir: str) -> str:
    """Short stable name for an input folder, used to keep stored tables apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def input_state(spark: SparkSession, source_dir: str) -> str:
    """Digest of the names, sizes and modification times of the campaign's input files."""
    files = spark.read.format("binaryFile").load(f"{source_dir.rstrip('/')}/{{{','.join(INPUT_TABLES)}}}.parquet")
    listed = sorted(map(str, files.select("path", "length", "modificationTime").collect()))  # their content isn't read
    return hashlib.sha1("\n".join(listed).encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the table or model ``name`` derived from ``source_dir`` is stored.

    The path depends on the state of the input files, so what was made of earlier
    input is never taken for current.
    """
    key = f"{dataset_key(source_dir)}-{input_state(spark, source_dir)}"
    return f"{storage_root(spark)}/offerlens-v{STORAGE_VERSION}/tables/{key}/{name}"


def stored(df: DataFrame) -> DataFrame:
    """The table computed once and kept in the shared checkpoint folder, for steps that read it again."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a streaming job or a model file."""
    return f"{storage_root(spark)}/offerlens-v{STORAGE_VERSION}/runs/{name}-{uuid.uuid4().hex[:12]}"


def build_session(master: str = "local[*]", app_name: str = "offerlens") -> SparkSession:
    """Session for command-line runs; on a cluster, spark-submit settings win."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
