"""Fault injection helpers that fail a job just before or just after it commits written rows."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from cistern.sources import files


class Stopped(Exception):
    pass


@contextmanager
def stop_before_publishing(path_part, after=0):
    """Allow the first ``after`` commits to paths containing ``path_part``, then fail the rest."""
    create_text, attempts = files.create_text, count()

    def fail_before_write(spark, path, text):
        if path_part in path and next(attempts) >= after:
            raise Stopped(path)
        create_text(spark, path, text)

    with mock.patch.object(files, "create_text", fail_before_write):
        yield


@contextmanager
def stop_after_publishing(path_part):
    """Fail immediately after a successful commit to a path containing ``path_part``."""
    create_text = files.create_text

    def fail_after_write(spark, path, text):
        create_text(spark, path, text)
        if path_part in path:
            raise Stopped(path)

    with mock.patch.object(files, "create_text", fail_after_write):
        yield
