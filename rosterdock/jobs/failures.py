"""Log failed runs for on-call alerting. The log contains no member data, so it is safe to forward."""

from __future__ import annotations

import json
import re
import traceback
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import PurePath

from py4j.protocol import Py4JError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rosterdock.jobs.gates import DeliveryRejectedError
from rosterdock.sources.files import HadoopFolder, escape_glob
from rosterdock.sources.store import new_run_id

FAILURE_SCHEMA = "run_id string, job string, failed_at timestamp, error_type string, error_text string"

# Matches Spark error conditions and Java exception class names.
_ERROR_NAME = re.compile(
    r"\[[A-Z]+(?:[_.][A-Z]+)+\]|\b(?:java|org\.apache)(?:\.\w+)+(?:Exception|Error)\b"
)
_LONG_NUMBER = re.compile(r"\d{6,}")


def sanitize_error_text(error: BaseException) -> str:
    """Return a description of the error with any data values redacted.

    Personal names cannot be reliably detected, so only known-safe text is kept: this library's rejection messages
    and Spark message templates without their parameters. Other errors are described by their traceback locations.
    """
    if isinstance(error, DeliveryRejectedError):
        return _LONG_NUMBER.sub("#", str(error))
    error_names = {}
    # Spark exceptions fetch their message from the JVM, which may no longer be running.
    with suppress(Py4JError, OSError):
        if isinstance(error, PySparkException) and error.getCondition():
            message = error.getMessage()
            parameters = sorted(
                (error.getMessageParameters() or {}).items(),
                key=lambda item: -len(item[1]),
            )
            for name, value in parameters:
                message = message.replace(value, f"<{name}>") if value else message
            return message
        error_names = dict.fromkeys(_ERROR_NAME.findall(str(error)))
    frames = traceback.extract_tb(error.__traceback__)
    locations = [f"{PurePath(frame.filename).name}:{frame.lineno}" for frame in frames]
    return " ".join([*error_names, "(message withheld) at", " > ".join(locations)])


class FailureLog:
    """A log with one small file per failed run, stored separately from the tables in case they caused the failure.

    Recording a failure does not run a Spark job, and works even if the session has stopped or the JVM has crashed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = HadoopFolder(spark, path)
        self._uri = self._folder.arrow_uri()

    @contextmanager
    def watching(self, job: str) -> Iterator[str]:
        """Yield a new run ID. If the block raises, log the failure under that ID and re-raise the original error."""
        run_id = new_run_id()
        try:
            yield run_id
        except Exception as error:
            try:
                entry = {
                    "run_id": run_id,
                    "job": job,
                    "failed_at": datetime.now(UTC).isoformat(),
                }
                entry |= {
                    "error_type": type(error).__name__,
                    "error_text": sanitize_error_text(error),
                }
                self._publish(f"{run_id}.json", json.dumps(entry))
            except Exception as logging_error:
                error.add_note(
                    f"Run {run_id} could not be recorded in {self.path}: {type(logging_error).__name__}"
                )
            raise

    def _publish(self, file_name: str, text: str) -> None:
        try:
            self._folder.publish(file_name, text)
        except (Py4JError, OSError):
            filesystem, root = fs.FileSystem.from_uri(self._uri)
            filesystem.create_dir(root)
            with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
                stream.write(text.encode())

    def read(self) -> DataFrame:
        """Return one row per failed run."""
        return self.spark.read.schema(FAILURE_SCHEMA).json(
            [escape_glob(self.path)] if self._folder.exists() else []
        )
