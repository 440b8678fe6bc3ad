"""Token shard format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is encoded as its frequency rank within the shard, and the rank is split into one-byte
chunks. Level 0 stores the least significant chunk of every token, level 1 the next chunk of tokens
that need one, and so on. Each level's bitmap marks the chunks that continue, and the number of set
bits before a chunk is its index in the next level. A rank directory provides that count in constant
time, so a token can be looked up with a few small reads and without decoding adjacent tokens.

All numbers are little-endian, and each section is padded to a multiple of 8 bytes::

    header      MAGIC; u64 document, code and level counts; u64 chunk count for each of 4 levels
    documents   i64 ids; u8 id validity flags; i64 token offsets, followed by the total token count
    codebook    u32 token id for each rank
    each level  u8 chunks; then, except in the last level, the bitmap in blocks of 512 bits and
                a u64 count of the set bits before each block
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.batches import lengths_to_offsets

MAGIC = b"SLWDAC01"
MAX_LEVELS = 4
HEADER = f"<8s3Q{MAX_LEVELS}Q"
HEADER_BYTES = struct.calcsize(HEADER)
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


def write_shard(
    sink: pa.NativeFile, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write a shard from concatenated ``token_ids``, with document boundaries at ``offsets``."""
    counts = pa.array(token_ids).value_counts()
    unique_ids = counts.field("values").to_numpy()
    frequencies = counts.field("counts").to_numpy()
    codebook = unique_ids[np.lexsort([unique_ids, -frequencies])]
    codes = pc.index_in(pa.array(token_ids), pa.array(codebook)).to_numpy()
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    parts = [
        doc_ids.fill_null(0).to_numpy(),
        has_id,
        offsets.astype("<i8"),
        codebook.astype("<u4"),
    ]
    sizes = []
    while len(codes):
        sizes.append(len(codes))
        has_next = codes > 0xFF
        parts.append(codes.astype(np.uint8))
        codes = codes[has_next] >> 8
        if len(codes):
            bitmap = np.packbits(has_next, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % BLOCK_BYTES))
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, BLOCK_BYTES).sum(axis=1)
            )
            parts += [bitmap, lengths_to_offsets(block_popcounts)[:-1]]
    padding = [0] * (MAX_LEVELS - len(sizes))
    sink.write(
        struct.pack(
            HEADER, MAGIC, len(doc_ids), len(codebook), len(sizes), *sizes, *padding
        )
    )
    for part in parts:
        sink.write(part.tobytes() + bytes(-part.nbytes % 8))


class Shard:
    """Random-access reader for a seekable shard file. ``shard[i]`` is the ``i``-th token id."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        header = source.read_at(HEADER_BYTES, 0)
        if len(header) < HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError("not a token shard")
        _, n_docs, n_codes, self._levels, *self._sizes = struct.unpack(HEADER, header)
        parts = {
            "doc_ids": ("<i8", n_docs),
            "has_id": ("?", n_docs),
            "offsets": ("<i8", n_docs + 1),
            "codebook": ("<u4", n_codes),
        }
        for level, size in enumerate(self._sizes[: self._levels]):
            n_blocks = -(-size // BLOCK_BITS) if level + 1 < self._levels else 0
            parts[f"chunks{level}"] = ("u1", size)
            parts[f"bitmap{level}"] = ("u1", n_blocks * BLOCK_BYTES)
            parts[f"ranks{level}"] = ("<i8", n_blocks)
        self._parts, offset = {}, HEADER_BYTES
        for name, (dtype, count) in parts.items():
            self._parts[name] = (np.dtype(dtype), offset, count)
            offset += -(-count * np.dtype(dtype).itemsize // 8) * 8
        if offset != source.size():
            raise ValueError(f"a token shard of {offset} bytes has {source.size()}")

    def __len__(self) -> int:
        return self._sizes[0]

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        code = 0
        for level in range(self._levels):
            code |= self._item(f"chunks{level}", position) << 8 * level
            if level + 1 == self._levels:
                break
            block, bit = divmod(position, BLOCK_BITS)
            bitmap_block = self._read(
                f"bitmap{level}", block * BLOCK_BYTES, BLOCK_BYTES
            )
            bits = int.from_bytes(bitmap_block, "little")
            if not bits >> bit & 1:
                break
            position = (
                self._item(f"ranks{level}", block) + (bits & (1 << bit) - 1).bit_count()
            )
        return self._item("codebook", code)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets within the shard."""
        return pa.array(self._read("doc_ids"), mask=~self._read("has_id")), self._read(
            "offsets"
        )

    def all_ids(self) -> np.ndarray:
        """Decode all token ids in one sequential pass per level."""
        codes = np.zeros(0, np.uint32)
        for level in reversed(range(self._levels)):
            high_bits = codes
            codes = self._read(f"chunks{level}").astype(np.uint32)
            bitmap = np.unpackbits(self._read(f"bitmap{level}"), bitorder="little")
            codes[np.flatnonzero(bitmap.view(bool))] |= high_bits << 8
        return self._read("codebook")[codes]

    def _item(self, part: str, index: int) -> int:
        return int(self._read(part, index, 1)[0])

    def _read(self, part: str, start: int = 0, count: int | None = None) -> np.ndarray:
        dtype, offset, size = self._parts[part]
        n_bytes = (size if count is None else count) * dtype.itemsize
        return np.frombuffer(
            self._source.read_at(n_bytes, offset + start * dtype.itemsize), dtype
        )
