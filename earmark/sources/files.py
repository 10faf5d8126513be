"""File operations via the Hadoop FileSystem API, supporting any location Spark can read."""

from pyspark.sql import SparkSession

# By default a file stream ignores files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}


class Folder:
    """A directory on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the full path of ``name`` inside this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (by default, the directory itself) exists."""
        return self._system.exists(self._resolve(name))

    def glob(self, pattern: str = "") -> list[str]:
        """Return the full paths matching ``pattern``, sorted."""
        statuses = self._system.globStatus(self._resolve(pattern))
        if not statuses:
            return []
        # Fetch all paths as one string to avoid a JVM round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small metadata file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small metadata file, renaming it into place only once it is fully written."""
        stream = self._system.create(self._resolve(f"{name}.partial"), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(f"{name}.partial", name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory; ``new_name`` must not already exist."""
        target = self._resolve(new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(
            self._resolve(name), target
        ):
            raise OSError(f"cannot move {self.child(name)} to {self.child(new_name)}")

    def _resolve(self, name: str = ""):
        return self._path_class(self.child(name))
