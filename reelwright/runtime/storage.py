"""Directory listings and small control files on any file system Spark supports, local or shared."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """Metadata for one entry in a directory listing."""

    name: str
    path: str
    modified_ms: int
    size: int


class Storage:
    """Wrapper around the session's Hadoop file systems. It never deletes data."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def list(self, directory: str) -> list[FileInfo]:
        """List a directory's non-hidden entries. A file path lists that file; a missing path returns an empty list."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        entries = []
        for status in fs.listStatus(hadoop_path):
            path = status.getPath().toString()
            entries.append(
                FileInfo(
                    path.rsplit("/", 1)[-1],
                    path,
                    status.getModificationTime(),
                    status.getLen(),
                )
            )
        return [entry for entry in entries if not entry.name.startswith((".", "_"))]

    def written_parts(self, directory: str) -> Sequence[str]:
        """Return the paths of the non-empty Spark part files in a directory, in row order."""
        parts = sorted(
            self.list(directory),
            key=lambda part: (int(part.name.split("-")[1]), len(part.name), part.name),
        )
        return [part.path for part in parts if part.size]

    def set_time(self, path: str, modified_ms: int) -> None:
        """Set a file's modification time."""
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, modified_ms, -1)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file. Raise FileExistsError if the target exists or the rename fails."""
        fs, target_path = self._resolve(new_path)
        if fs.exists(target_path) or not fs.rename(
            self._hadoop.fs.Path(path), target_path
        ):
            raise FileExistsError(f"{new_path} was published by another writer")

    def size_in_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_json(self, path: str) -> dict:
        """Read a small JSON document."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(bytearray(text, "utf-8"))

    def write_json(self, path: str, document: dict) -> None:
        """Write a small JSON document as one UTF-8 line, so that Spark can read it as a row."""
        self.write_text(
            path, json.dumps(document, ensure_ascii=False, default=str) + "\n"
        )

    def join_files(self, parts: Sequence[str], path: str) -> None:
        """Concatenate ``parts`` into a new file. The parts must share a directory and may be consumed.

        File systems with native concat, such as HDFS, reassign the blocks without copying data. On others, the bytes
        are streamed through a small buffer. The file is published atomically.
        """
        (fs, target_path), sources = self._resolve(path), [
            self._resolve(part) for part in parts
        ]
        can_concat = sources[0][0].getUri() == fs.getUri()
        can_concat = can_concat and fs.hasPathCapability(
            target_path, "fs.capability.paths.concat"
        )
        tmp = self._hadoop.fs.Path(
            (sources[0][1] if can_concat else target_path).getParent(),
            f"_{uuid.uuid4().hex}",
        )
        if can_concat:
            source_paths = self._gateway.new_array(self._hadoop.fs.Path, len(sources))
            source_paths[:] = [source_path for _, source_path in sources]
            fs.create(tmp).close()
            fs.concat(tmp, source_paths)
            fs.mkdirs(target_path.getParent())
        else:
            with closing(fs.create(tmp)) as output_stream:
                for source_fs, source_path in sources:
                    with closing(source_fs.open(source_path)) as input_stream:
                        self._hadoop.io.IOUtils.copyBytes(
                            input_stream, output_stream, 1 << 20
                        )
        self.rename(tmp.toString(), path)

    def publish_json(
        self, path: str, document: dict, modified_ms: int | None = None
    ) -> None:
        """Write a JSON document atomically. The path must not already exist."""
        directory, name = path.rsplit("/", 1)
        tmp = f"{directory}/_{name}.{uuid.uuid4().hex}"
        self.write_json(tmp, document)
        if modified_ms is not None:
            self.set_time(tmp, modified_ms)
        self.rename(tmp, path)
