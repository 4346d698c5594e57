"""File system operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def locate(self, name: str = ""):
        """Return the Hadoop ``FileSystem`` and ``Path`` of an entry, or of the folder itself."""
        path = self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def url(self, name: str = "") -> str:
        """Return the fully qualified URL of an entry or of the folder, valid from any working directory."""
        file_system, path = self.locate(name)
        return file_system.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        file_system, path = self.locate(name)
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the folder's path points to a file."""
        file_system, path = self.locate()
        return file_system.isFile(path)

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not exist yet."""
        file_system, path = self.locate()
        if target.has("") or not file_system.rename(path, target.locate()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self.locate()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, fetched as a single string to avoid one JVM call per entry."""
        file_system, path = self.locate()
        if not file_system.exists(path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        serialised_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{serialised_paths[1:-1]}".split(f",{self.url()}/")[1:])

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self.locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not exist yet."""
        file_system, path = self.locate(name)
        if file_system.exists(path):
            raise FileExistsError(f"{self.path}/{name}")
        _, temp_path = self.locate(f".{name}.{uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not publish {self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
