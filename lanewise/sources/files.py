"""File operations using the Hadoop FileSystem API, so paths resolve as in Spark's readers."""

import copy
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.hadoop_path.getName()

    def beside(self, name: str) -> "Location":
        """Return the sibling location with the given name."""
        return Location(self.spark, self.path.removesuffix(self.name) + name)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self.file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def write_text(self, text: str) -> None:
        """Write a small file, which must not exist yet."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename_to(self, target: "Location") -> None:
        """Move the file or folder to ``target``, which must not exist yet."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class OwnFolder:
    """A uniquely named folder owned by this process. Only owned folders are ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"

    def rename_to(self, target: Location) -> None:
        """Move the folder to ``target``, which must not exist yet."""
        self.location.rename_to(target)
        self.location = target

    def move_out(self, path: str, target: Location) -> "OwnFolder":
        """Move a subfolder to ``target``, which must not exist yet, and retain ownership of it."""
        subfolder = copy.copy(self)
        subfolder.location = self.location / path
        subfolder.rename_to(target)
        return subfolder

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self.location.file_system.delete(self.location.hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self.location.file_system.deleteOnExit(self.location.hadoop_path)
