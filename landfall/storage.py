"""File access from executor tasks, using the storage settings of the driver's Spark session."""

from __future__ import annotations

import errno
import io
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

Result = TypeVar("Result")

# Backoff before each retry of a read that failed with a transient error.
RETRY_DELAYS_SECONDS = (0.2, 1, 5)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores where an object becomes visible atomically, once its upload completes.
_ATOMIC_UPLOADS = {"s3", "gcs"}
# Maps fs.s3a endpoint and credential settings to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SWITCHES = (
    "path.style.access",
    "connection.ssl.enabled",
    "aws.credentials.provider",
)
_SETTINGS_PATTERN = (
    rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_OPTIONS, *_S3_SWITCHES])})$"
    r"|^fs\.viewfs\.mounttable\..+\.link\.|^dfs\.(nameservices|ha\.namenodes|namenode\.rpc-address|client\.failover)"
)
# Permanent errors that are specific to one object, so retrying does not help.
_NON_RETRYABLE_ERRNOS = (
    errno.ENOENT,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EACCES,
    errno.EPERM,
    errno.ENAMETOOLONG,
    errno.ELOOP,
)


class StoreUnavailableError(Exception):
    """Raised when a read exhausts its retries. This does not mean the object is bad, so it fails the task."""


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop settings that ``Storage`` uses."""
    return dict(
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getValByRegex(_SETTINGS_PATTERN)
    )


def build_s3_options(settings: Mapping[str, str], bucket: str) -> dict:
    """Translate S3A settings into Arrow options for a bucket. Per-bucket settings override global ones."""

    def get_setting(name: str) -> str:
        return settings.get(
            f"fs.s3a.bucket.{bucket}.{name}", settings.get(f"fs.s3a.{name}", "")
        ).strip()

    options: dict = {
        option: get_setting(name)
        for name, option in _S3_OPTIONS.items()
        if get_setting(name)
    }
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = (
            get_setting("path.style.access").lower() != "true"
        )
    if get_setting("connection.ssl.enabled").lower() == "false":
        options["scheme"] = "http"
    if get_setting("aws.credentials.provider").endswith(
        "AnonymousAWSCredentialsProvider"
    ):
        options["anonymous"] = True
    return options


def _read_with_retries(read: Callable[[], Result]) -> Result:
    delays = iter(RETRY_DELAYS_SECONDS)
    while True:
        try:
            return read()
        except OSError as error:
            if (
                error.errno in _NON_RETRYABLE_ERRNOS
                or isinstance(error, FileNotFoundError)
                or "ACCESS_DENIED" in str(error)
            ):
                raise
            if (delay := next(delays, None)) is None:
                raise StoreUnavailableError(str(error)) from error
            time.sleep(delay)


class _RetryingFile(io.RawIOBase):
    """A file wrapper that retries failed reads, so a decoder's own ``OSError`` always indicates corrupt content."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(0, offset + (0, self._position, self._size)[whence])
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = max(0, self._size - self._position)
        size = remaining if size < 0 else min(size, remaining)
        content = (
            _read_with_retries(lambda: self._file.read_at(size, self._position))
            if size
            else b""
        )
        self._position += len(content)
        return content

    def close(self) -> None:
        self._file.close()
        super().close()


class Storage:
    """Resolves Spark-style URIs, caching one connection per file system."""

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._settings = dict(settings or {})
        self._connections: dict[str, tuple[fs.FileSystem, str]] = {
            "": (fs.LocalFileSystem(), "")
        }

    def _mounted(self, mount_table: str, path: str) -> str:
        """Resolve a path to its target URI through a ViewFs mount table."""
        prefix = f"fs.viewfs.mounttable.{mount_table or 'default'}.link."
        for name, target in self._settings.items():
            if name.startswith(prefix) and f"/{path}/".startswith(
                mount_point := name.removeprefix(prefix).rstrip("/") + "/"
            ):
                return f"{target.rstrip('/')}/{path[len(mount_point) - 1 :]}"
        raise FileNotFoundError(f"nothing is mounted at viewfs://{mount_table}/{path}")

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme == "s3" and (options := build_s3_options(self._settings, authority)):
            return fs.S3FileSystem(**options), authority
        if scheme == "hdfs":
            host = f"hdfs://{authority}" if authority else "default"
            return fs.HadoopFileSystem(host, 0, extra_conf=self._settings), ""
        return fs.FileSystem.from_uri(f"{scheme}://{authority}")

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and path. As in Hadoop, the path is not percent-decoded."""
        if uri.startswith(("/", "file:")):
            base_uri, path = "", uri.removeprefix("file:")
        else:
            scheme, _, rest = uri.partition("://")
            authority, _, path = rest.partition("/")
            if scheme == "viewfs":
                return self.locate(self._mounted(authority, path))
            base_uri = f"{scheme}://{authority}"
            if base_uri not in self._connections:
                self._connections[base_uri] = self._connect(
                    _ARROW_SCHEMES.get(scheme, scheme), authority
                )
        filesystem, root = self._connections[base_uri]
        return filesystem, f"{root.rstrip('/')}/{path.lstrip('/')}"

    def _ask(
        self, uri: str, operation: Callable[[fs.FileSystem, str], Result]
    ) -> Result:
        return _read_with_retries(lambda: operation(*self.locate(uri)))

    def info(self, uri: str) -> fs.FileInfo:
        """Return file metadata for a URI, which need not exist."""
        return self._ask(uri, fs.FileSystem.get_file_info)

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List a folder's files and subfolders non-recursively. Return an empty list if it does not exist."""
        return self._ask(
            folder,
            lambda store, path: store.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ),
        )

    def open(self, uri: str) -> BinaryIO:
        """Open a file for reading."""
        return self._ask(
            uri, lambda store, path: _RetryingFile(store.open_input_file(path))
        )

    def open_blob(self, blob: dict) -> BinaryIO:
        """Open the content of a row in a store's ``blobs``, from either its ``uri`` or its inline ``raw_bytes``."""
        return (
            self.open(blob["uri"])
            if blob["uri"]
            else pa.BufferReader(blob["raw_bytes"] or b"")
        )

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, even if several task attempts write to the same URI."""
        filesystem, path = self.locate(uri)
        if filesystem.type_name in _ATOMIC_UPLOADS:
            buffer = pa.BufferOutputStream()
            yield buffer
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(buffer.getvalue())
            return
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(folder)
        try:
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                yield stream
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
