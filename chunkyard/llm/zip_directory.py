"""Locate the members of a ZIP file using range reads, without extracting the archive.

Record layouts follow the ZIP specification (APPNOTE), sections 4.3 and 4.5.3.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) - offset < self.size
        ):
            raise ValueError(f"the ZIP record {self.signature!r} is missing or cut off")
        return struct.unpack_from(self.layout, data, offset)


# Signature and struct format of each record type; "x" skips unused fields.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4x8xIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<4x36xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x22xHH")

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_BLOCK_BYTES = 1 << 20


class Member(NamedTuple):
    """An archive member whose data occupies ``stored_bytes`` bytes starting at ``data_offset``."""

    name: str
    method: int
    data_offset: int
    stored_bytes: int
    size: int


def read_members(archive: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raises ``ValueError`` for a corrupt archive."""
    directory = archive.read_at(*_locate_central_directory(archive))
    pos = 0
    while pos < len(directory):
        flags, method, stored_bytes, size, *lengths, offset = _CENTRAL_HEADER.fields(
            directory, pos
        )
        name_pos = pos + _CENTRAL_HEADER.size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        size, stored_bytes, offset = _apply_zip64_extra(
            [size, stored_bytes, offset], extra
        )

        # The local header has its own name and extra fields, which may differ in length.
        local_header = archive.read_at(_LOCAL_HEADER.size, offset)
        data_offset = (
            offset + len(local_header) + sum(_LOCAL_HEADER.fields(local_header))
        )
        yield Member(name, method, data_offset, stored_bytes, size)
        pos = name_pos + sum(lengths)


def read_blocks(archive: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's content in blocks, also decompressing ``.gz`` files."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    end = member.data_offset + member.stored_bytes
    starts = range(member.data_offset, end, _BLOCK_BYTES)
    blocks = (
        archive.read_at(min(_BLOCK_BYTES, end - start), start) for start in starts
    )
    if member.method == DEFLATED:
        blocks = _decompress_blocks(blocks, -zlib.MAX_WBITS)
    return (
        _decompress_blocks(blocks, 16 + zlib.MAX_WBITS)
        if member.name.endswith(".gz")
        else blocks
    )


def _decompress_blocks(blocks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Yield decompressed blocks of bounded size, regardless of the compression ratio."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("a compressed member is cut off")


def _locate_central_directory(archive: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    locator_bytes = _ZIP64_EOCD_LOCATOR.size
    eocd_bytes = _EOCD.size
    tail_bytes = min(archive.size(), locator_bytes + eocd_bytes + _MAX_COMMENT_BYTES)
    tail = archive.read_at(tail_bytes, archive.size() - tail_bytes)
    # The archive comment may also contain the EOCD signature, so check each match's comment length.
    pos = max(len(tail) - eocd_bytes + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_bytes = _EOCD.fields(tail, pos)
        if pos + eocd_bytes + comment_bytes != len(tail):
            continue
        locator_pos = pos - locator_bytes
        if locator_pos < 0 or not tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, locator_pos
        ):
            return size, offset
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.fields(tail, locator_pos)
        return _ZIP64_EOCD.fields(archive.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
    raise ValueError("the file does not end like a ZIP archive")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_EXTRA)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
