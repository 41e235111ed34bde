"""Simulate a crash between writing a version's data files and writing its commit marker."""

from contextlib import contextmanager
from unittest.mock import patch

from bidlens.sources.files import Location


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


@contextmanager
def stopping_before_marker(output_name: str):
    """Fail every write to the named output directory just before its commit marker is created."""
    original_create_marker = Location.create_marker

    def create_marker_or_crash(location: Location) -> None:
        if f"/{output_name}/_finished/" in location.address:
            raise SimulatedCrash
        original_create_marker(location)

    with patch.object(Location, "create_marker", create_marker_or_crash):
        yield
