"""NumPy and Arrow helpers for the work inside a task, in pieces small enough to stay in cache."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def cumulative_count(flags: np.ndarray) -> np.ndarray:
    """How many flags are set up to each one. Summing in place saves NumPy a conversion per element."""
    counts = flags.astype(np.int32)
    return np.cumsum(counts, dtype=np.int32, out=counts)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs of neighbours that exceed `limit` in total by their last item at most."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def text_batch_slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[slice]:
    """Runs of whole texts of about `size` bytes."""
    return batch_slices(pc.binary_length(texts).to_numpy() + 1, size)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets of the strings in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`: the binary strings between neighbouring offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all bits, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle. Their bytes are grouped by significance, so unused ones cost nothing."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """The integers that `pack` was given, as a flat array."""
    planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True),
        np.uint8,
    )
    planes = planes.reshape(np.dtype(dtype).itemsize, -1)
    values = np.zeros(planes.shape[::-1], np.uint8)
    for used in np.flatnonzero(planes.max(axis=1, initial=0)).tolist():
        values[:, used] = planes[used]
    return values.reshape(-1).view(dtype)
