"""Prefix scan over an array, which Spark has no built-in function for."""


def build_exclusive_scan_sql(items: str, initial: str, merge: str) -> str:
    """Build SQL for the accumulator value before each element in ``aggregate(items, initial, merge)``.

    ``items`` must be a non-empty array. Appending to an array copies it, so the scan works in small
    chunks: one pass computes each chunk's initial state, and a second scans each chunk from that state.
    """

    def scan_sql(array: str, seed: str, elements: str) -> str:
        appended = (
            f"array_append(seen, aggregate({elements}, element_at(seen, -1), {merge}))"
        )
        return f"aggregate(slice({array}, 1, size({array}) - 1), array({seed}), (seen, next) -> {appended})"

    chunk_size = f"greatest(int(cbrt(size({items}))), 16)"
    chunks = f"transform(sequence(1, size({items}), {chunk_size}), first -> slice({items}, first, {chunk_size}))"
    scans = f"zip_with(runs, {scan_sql('runs', initial, 'next')}, (run, met) -> {scan_sql('run', 'met', 'array(next)')})"
    return f"flatten(transform(array({chunks}), runs -> {scans})[0])"
