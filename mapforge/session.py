"""Session setup: the shape-algebra functions and a reliable checkpoint folder.

The shape algebra (buffer, union, intersection, hull, simplification) runs in the JVM through the
JTS library that ships with PySpark. ``mapforge/jvm/src`` holds a small adapter between the geometry
struct and JTS. Its jar comes with the package (``mapforge/jvm/mapforge-jts.jar``) and is added to the
session with ``ADD JAR``, which also ships it to every executor. After changing the sources, rebuild
the jar with ``python -m mapforge.session``.
"""

from __future__ import annotations

import glob
import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

from mapforge.functions.geometry import GEOM_DDL

_HERE = os.path.dirname(os.path.abspath(__file__))
_SRC = os.path.join(_HERE, "jvm", "src")
JAR_PATH = os.path.join(_HERE, "jvm", "mapforge-jts.jar")
_DIGEST_ENTRY = "META-INF/sources.sha256"
_LOCK = threading.Lock()

_U = "mapforge.jts.Udfs$"

# name, Java class, return type
FUNCTIONS = [
    ("mf_buffer", _U + "Buffer", GEOM_DDL),
    ("mf_buffer_chain", _U + "BufferChain", GEOM_DDL),
    ("mf_union", _U + "Union", GEOM_DDL),
    ("mf_reshape", _U + "Reshape", GEOM_DDL),
    ("mf_join", _U + "Join", GEOM_DDL),
    ("mf_intersection", _U + "Intersection", GEOM_DDL),
    ("mf_symbol_part", _U + "SymbolPart", GEOM_DDL),
    (
        "mf_road_distances",
        "mapforge.jts.Roadside$Distances",
        "array<struct<fid:bigint,pid:int,n_roads:int,dist:double>>",
    ),
    (
        "mf_road_conflicts",
        "mapforge.jts.Roadside$Conflicts",
        f"array<struct<fid:bigint,pid:int,n_roads:int,geom:{GEOM_DDL}>>",
    ),
    ("mf_free_part", _U + "FreePart", GEOM_DDL),
    ("mf_nearest_spots", _U + "NearestSpots", "array<struct<g_fid:bigint,shift:double,x:double,y:double>>"),
    ("mf_intersects", _U + "Intersects", "boolean"),
    ("mf_distance", _U + "Distance", "double"),
    ("mf_convex_hull", _U + "ConvexHull", GEOM_DDL),
    ("mf_is_valid", _U + "IsValid", "boolean"),
    (
        "mf_parse_ewkt",
        _U + "ParseEwkt",
        f"struct<parsed:boolean,kind:string,srid:int,n_points:int,geom:{GEOM_DDL}>",
    ),
    ("mf_simplify_dp", _U + "SimplifyDP", GEOM_DDL),
    ("mf_simplify_vw", _U + "SimplifyVW", GEOM_DDL),
    ("mf_drop_collinear", _U + "DropCollinear", GEOM_DDL),
    ("mf_nest_rings", _U + "NestRings", GEOM_DDL),
    ("mf_relation_area", _U + "RelationArea", GEOM_DDL),
    ("mf_touching", _U + "Touching", "array<struct<node:bigint,root:bigint>>"),
    ("mf_local_components", _U + "LocalComponents", "array<struct<node:bigint,root:bigint>>"),
    (
        "mf_oriented_envelope",
        _U + "OrientedEnvelope",
        f"struct<area:double,width:double,length:double,angle:double,geom:{GEOM_DDL}>",
    ),
]


def _digest(sources: list[str]) -> str:
    """Fingerprint of the adapter's sources, stored in the jar so that a stale one is noticed."""
    seen = hashlib.sha256()
    for path in sources:
        with open(path, "rb") as f:
            seen.update(f.read())
    return seen.hexdigest()


def _jar_digest(path: str) -> str | None:
    try:
        with zipfile.ZipFile(path) as jar:
            return jar.read(_DIGEST_ENTRY).decode()
    except (OSError, KeyError, zipfile.BadZipFile):
        return None


def build_jar(spark: SparkSession) -> str:
    """The adapter's jar: the shipped one, or a fresh build when the sources were changed.

    The class path for the compiler is the running session's own, so it does not matter where or
    how PySpark is installed. A changed adapter is built in a temporary folder when the package
    folder cannot be written. Without a compiler the shipped jar is used as it is.
    """
    sources = sorted(glob.glob(os.path.join(_SRC, "**", "*.java"), recursive=True))
    wanted = _digest(sources)
    with _LOCK:
        if not sources or _jar_digest(JAR_PATH) == wanted:
            return JAR_PATH
        if shutil.which("javac") is None and os.path.exists(JAR_PATH):
            return JAR_PATH
        class_path = spark._jvm.java.lang.System.getProperty("java.class.path")
        with tempfile.TemporaryDirectory(prefix="mapforge-classes-") as classes:
            subprocess.run(
                ["javac", "-nowarn", "--release", "17", "-encoding", "UTF-8", "-cp", class_path]
                + ["-d", classes, *sources],
                check=True,
                capture_output=True,
            )
            target = JAR_PATH
            if not os.access(os.path.dirname(JAR_PATH), os.W_OK):
                target = os.path.join(tempfile.mkdtemp(prefix="mapforge-jar-"), "mapforge-jts.jar")
            staged = f"{target}.{os.getpid()}.tmp"
            with zipfile.ZipFile(staged, "w", zipfile.ZIP_DEFLATED) as jar:
                jar.writestr("META-INF/MANIFEST.MF", "Manifest-Version: 1.0\n\n")
                jar.writestr(_DIGEST_ENTRY, wanted)
                for folder, _, files in sorted(os.walk(classes)):
                    for name in sorted(files):
                        path = os.path.join(folder, name)
                        jar.write(path, os.path.relpath(path, classes))
            os.replace(staged, target)
    return target


def ensure_functions(spark: SparkSession) -> None:
    """Registers the ``mf_*`` shape functions in this session (idempotent)."""
    if all(spark.catalog.functionExists(name) for name, _, _ in FUNCTIONS[-2:]):
        return
    try:
        spark.udf.registerJavaFunction(*FUNCTIONS[0])
    except Exception:
        spark.sql(f"ADD JAR '{build_jar(spark)}'")
    for name, cls, rtype in FUNCTIONS:
        spark.udf.registerJavaFunction(name, cls, rtype)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers of a session, for clusters where it is not installed."""
    archive = os.path.join(tempfile.mkdtemp(prefix="mapforge-package-"), "mapforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as package:
        for path in sorted(glob.glob(os.path.join(_HERE, "**", "*.py"), recursive=True)):
            package.write(path, os.path.relpath(path, os.path.dirname(_HERE)))
    spark.sparkContext.addPyFile(archive)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session that
    names none gets a fresh folder of its own, since local mode runs on one machine.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured is None and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
    target = configured or tempfile.mkdtemp(prefix="mapforge-checkpoints-")
    sc.setCheckpointDir(target)
    return sc._jsc.sc().getCheckpointDir().get()


def local_session(cores: int = 8, app: str = "mapforge") -> SparkSession:
    """A local session configured as the jobs expect: UTC, AQE, few shuffle partitions, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_functions(spark)
    return spark


if __name__ == "__main__":
    _builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
    print(build_jar(_builder.getOrCreate()))
