"""The shard file format: token ids in fixed-size blocks, transposed into planes that are compressed separately.

The high bits of token ids are mostly zero and the low bits nearly random, so separating them improves compression.

    chunk 0 ... chunk n-1    One zstandard frame per plane, lowest bits first. A chunk holds one block of ids.
    chunk index              The offset of every frame, and the end of the last, as little-endian uint64.
    trailer                  Number of ids (uint64), ids per block and bits per plane (uint32 each), ``MAGIC``.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANE1"
TRAILER_FORMAT = "<QII8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
ID_BITS = 32

# Planes contain few long repeats, so higher levels barely improve the compression ratio.
COMPRESSION_LEVEL = 1


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose ids into 4 byte planes, or into 32 bit planes packed eight bits to a byte."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if plane_bits == 8:
        return planes
    return np.packbits(
        np.unpackbits(planes, axis=0, bitorder="little"), axis=1, bitorder="little"
    )


def from_planes(planes: np.ndarray, plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct ``count`` ids from their planes. The inverse of ``to_planes``."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count, bitorder="little"),
            axis=0,
            bitorder="little",
        )
    return np.stack(list(planes), axis=1).view("<u4").ravel()


class ShardWriter:
    """Appends ids to a stream, buffering less than one block."""

    def __init__(self, stream: BinaryIO, ids_per_block: int, plane_bits: int):
        self.stream = stream
        self.block_ids = ids_per_block
        self.plane_bits = plane_bits
        self.compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        )
        self.pending = np.empty(0, np.uint32)
        self.frame_offsets = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        """Append ids and write any complete blocks."""
        self.count += len(ids)
        pending = np.concatenate([self.pending, ids.astype(np.uint32)])
        flush_count = len(pending) - len(pending) % self.block_ids
        for block in pending[:flush_count].reshape(-1, self.block_ids):
            self._write_chunk(block)
        self.pending = pending[flush_count:].copy()

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in to_planes(block, self.plane_bits):
            frame = self.compressor.compress(plane.tobytes())
            self.stream.write(frame)
            self.frame_offsets.append(self.frame_offsets[-1] + len(frame))

    def finish(self) -> None:
        """Flush any partial block, then write the chunk index and the trailer."""
        if len(self.pending):
            self._write_chunk(self.pending)
        self.stream.write(np.array(self.frame_offsets, "<u8").tobytes())
        self.stream.write(
            struct.pack(
                TRAILER_FORMAT, self.count, self.block_ids, self.plane_bits, MAGIC
            )
        )


class ShardReader:
    """Reads any range of ids from a seekable stream, decompressing only the chunks that contain it."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        trailer_offset = stream.seek(0, 2) - TRAILER_BYTES
        trailer = self._bytes(max(trailer_offset, 0), TRAILER_BYTES)
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("This is not a finished token shard.")
        self.count, self.block_ids, self.plane_bits, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        self.planes = ID_BITS // self.plane_bits
        index_bytes = 8 * (-(-self.count // self.block_ids) * self.planes + 1)
        self.frame_offsets = np.frombuffer(
            self._bytes(trailer_offset - index_bytes, index_bytes), "<u8"
        )
        self.open_number, self.open_block = None, None

    def _bytes(self, offset: int, size: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(size)

    def _block(self, block_index: int) -> np.ndarray:
        if block_index != self.open_number:
            offsets = self.frame_offsets[
                block_index * self.planes : (block_index + 1) * self.planes + 1
            ].tolist()
            chunk = np.frombuffer(
                self._bytes(offsets[0], offsets[-1] - offsets[0]), np.uint8
            )
            frames = np.split(chunk, [offset - offsets[0] for offset in offsets[1:-1]])
            planes = np.array(
                [
                    np.frombuffer(zstandard.decompress(frame), np.uint8)
                    for frame in frames
                ]
            )
            size = min(self.block_ids, self.count - block_index * self.block_ids)
            self.open_number, self.open_block = block_index, from_planes(
                planes, self.plane_bits, size
            )
        return self.open_block

    def read(self, position: int, count: int) -> np.ndarray:
        """Read ``count`` ids (at least one), starting at token offset ``position`` in the shard."""
        end, size = position + count, self.block_ids
        if not 0 <= position < end <= self.count:
            raise ValueError(
                f"Ids {position} to {end} are not in a shard of {self.count}."
            )
        block_indices = range(position // size, (end - 1) // size + 1)
        return np.concatenate(
            [
                self._block(i)[max(position - i * size, 0) : end - i * size]
                for i in block_indices
            ]
        )
