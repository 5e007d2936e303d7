"""File streaming, listing and metadata file I/O on any file system that Spark supports."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_FILES_PER_BATCH = 10_000

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_OPEN_COST = "spark.sql.files.openCostInBytes"


def session_for_small_files(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark`, tuned to reduce per-file overhead.

    By default Spark runs one listing task per file or directory, and a stream lists three times.
    It also assumes a 4 MB file open cost, so small files produce many tiny tasks and output files.
    """
    session = spark.newSession()
    settings = spark.conf.getAll
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings[_LISTING_TASKS] = str(min(max_tasks, int(spark.conf.get(_LISTING_TASKS))))
    settings.setdefault(_OPEN_COST, "64k")
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def file_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    """Return a recursive file stream reader limited to `max_files` files per micro-batch."""
    # By default Spark skips files more than a week older than the newest one it has seen, which
    # would drop a late export copied in with its original modification time.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge="36500d"
    )


class HadoopFileSystem:
    """Hadoop FileSystem wrapper that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob, or an empty list if the directory does not exist."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
