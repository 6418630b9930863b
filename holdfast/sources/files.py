"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A path on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self.file_system.listStatus(self.path)
            ]
            if self.exists()
            else []
        )

    def size(self) -> int:
        return self.file_system.getContentSummary(self.path).getLength()

    def move_to(self, destination: "Location") -> None:
        self.file_system.mkdirs(destination.path.getParent())
        if not self.file_system.rename(self.path, destination.path):
            raise OSError(f"Could not move {self.path} to {destination.path}.")

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def version(self) -> tuple[int, int, int]:
        """Return the size in bytes, file count and modification time, used to detect that a path was rewritten."""
        summary = self.file_system.getContentSummary(self.path)
        modified_at = self.file_system.getFileStatus(self.path).getModificationTime()
        return summary.getLength(), summary.getFileCount(), modified_at
