"""Fault injection helpers that crash a job at a chosen write."""

from __future__ import annotations

import pytest

from fareloom.sources import Dataset


class SimulatedCrash(Exception):
    pass


def fail_writes(monkeypatch: pytest.MonkeyPatch, output_name: str) -> None:
    """Make every write to ``output_name`` raise :class:`SimulatedCrash`."""
    original_append = Dataset.append

    def append_or_crash(dataset, rows, **options):
        if f"/{output_name}/" in f"{dataset.path}/":
            raise SimulatedCrash
        original_append(dataset, rows, **options)

    monkeypatch.setattr(Dataset, "append", append_or_crash)


def crash_before_write(output_name: str, job, *args) -> None:
    """Run ``job`` and crash it just before its first write to ``output_name``."""
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        fail_writes(monkeypatch, output_name)
        job(*args)
