"""Hadoop FileSystem operations that Spark's readers and writers don't provide."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def compression_suffixes(spark: SparkSession) -> list[str]:
    """List the file extensions, such as `.gz`, of the cluster's compression codecs."""
    sc = spark.sparkContext
    factory_class = getattr(
        sc._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    _, hadoop_conf = _get_hadoop_handles(sc)
    factory = factory_class(hadoop_conf)
    codec_names = (
        codec.getName() for codec in factory_class.getCodecClasses(hadoop_conf)
    )
    return [
        factory.getCodecByClassName(name).getDefaultExtension() for name in codec_names
    ]


class SharedPath:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._path = path_class(location)
        self._system = self._path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def matches_anything(self) -> bool:
        """Check whether this path or glob pattern matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def visible_names(self) -> list[str]:
        """List directory entries, excluding the hidden and marker files that Spark ignores."""
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Write text to a new file; fail if the file already exists."""
        self.write_new_bytes(text.encode())

    def write_new_bytes(self, content: bytes) -> None:
        """Write bytes to a new file; fail if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to_new(self, target: "SharedPath") -> bool:
        """Rename the file unless the target exists, and return whether it was renamed."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def move_once(self, target: "SharedPath") -> None:
        """Move the path idempotently: do nothing if the target already exists."""
        if not target.exists():
            self._system.mkdirs(target._path.getParent())
            if not self._system.rename(self._path, target._path):
                raise OSError(f"could not rename {self._path} to {target._path}")


class ManagedFolder(SharedPath):
    """A directory created by the current run. No other path type supports deletion."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
