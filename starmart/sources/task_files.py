"""Direct file I/O from Python tasks, for cases that Spark's built-in data sources do not cover.

Python tasks have no Hadoop client, so I/O uses PyArrow: local and mounted directories, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import uuid
from urllib.parse import quote

from pyarrow import ArrowException, fs

_LOCATION = re.compile(
    r"(?P<scheme>[a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their PyArrow equivalents, where they differ.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(location: str) -> str:
    """Convert a location returned by `storage.qualify_path` to a PyArrow URI."""
    scheme, authority, path = _LOCATION.fullmatch(location).groups("")
    return f"{_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified location."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))


def can_reach(location: str) -> bool:
    """Return whether PyArrow has a client for a fully qualified location's file system."""
    try:
        resolve(location)
    except (ArrowException, OSError):
        return False
    return True


def read(location: str) -> bytes:
    """Read a file as bytes."""
    filesystem, path = resolve(location)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def write(location: str, content: bytes) -> None:
    """Write to a temporary file and then rename it, so a failed task leaves no partial file at the destination."""
    filesystem, path = resolve(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
