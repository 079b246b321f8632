"""Fault injection: simulate a job crash immediately before or after a table is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from wishlens.scaling.folders import Folder


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_write(table_name: str, after: bool = False) -> Iterator[None]:
    original_publish = Folder.publish_text

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        is_target_table = f"/{table_name}/" in folder.location
        if after or not is_target_table:
            original_publish(folder, name, text)
        if is_target_table:
            raise Stopped(table_name)

    with mock.patch.object(Folder, "publish_text", publish_with_failure):
        yield
