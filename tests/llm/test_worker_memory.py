"""Python workers return the memory of a task that is through."""

import os

from ledgerlens.llm.worker_memory import releasing


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_memory_returns_after_a_task():
    last, peak = [], []

    @releasing
    def rows(batches):
        for size in batches:
            values = [bytes(1000) for _ in range(size)]
            # Still in use afterwards, at the end of the heap, which keeps the C library from shrinking it.
            last.append(values[-1])
            peak.append(resident_mb())
            yield len(values)

    before = resident_mb()
    assert list(rows(iter([300_000]))) == [300_000]
    assert peak[0] - before > 200
    assert resident_mb() - before < 100
