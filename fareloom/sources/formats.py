"""File formats and the reader/writer options needed for a lossless round trip."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


_TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

PARQUET = FileFormat("parquet")

JSON = FileFormat(
    "json", {"timestampFormat": _TIMESTAMP_FORMAT_MICROS, "timeZone": "UTC"}
)

CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TIMESTAMP_FORMAT_MICROS,
        "timeZone": "UTC",
        # Values may contain newlines, so files are not splittable and each must fit in one task.
        "multiLine": "true",
        "maxRecordsPerFile": "2000000",
    },
)
