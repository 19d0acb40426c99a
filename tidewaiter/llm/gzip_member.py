"""Read a single gzip member of any size in bounded memory, inside a Python task."""

import zlib
from typing import BinaryIO

# Deflate's maximum ratio is about 1,000:1, so a read of this size decompresses to about 8 MB at most.
_READ_BYTES = 1 << 13


class GzipMember:
    """File-like reader that decompresses the gzip member at `offset`, reading no further than `end`.

    Seeking discards all data before the new position and cannot go past what has been read.
    Corrupt data or a checksum mismatch raises `zlib.error`. Other readers may use `file` between
    calls.
    """

    def __init__(self, file: BinaryIO, offset: int, end: int):
        self._file = file
        self._offset = offset
        self._end = end
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._held = bytearray()
        self._forgotten = 0
        self._at = 0
        self.packed_bytes = 0

    @property
    def is_whole(self) -> bool:
        """Whether the end of the member has been reached and its checksum verified."""
        return self._inflater.eof

    def peek(self, size: int) -> bytes:
        while len(self._held) < self._at + size and self._unpack_more():
            pass
        return bytes(self._held[self._at : self._at + size])

    def read(self, size: int) -> bytes:
        data = self.peek(size)
        self._at += len(data)
        return data

    def readline(self, limit: int) -> bytes:
        search_start = self._at
        while (newline_pos := self._held.find(b"\n", search_start)) < 0:
            search_start = len(self._held)
            if search_start - self._at >= limit or not self._unpack_more():
                return self.read(limit)
        return self.read(min(newline_pos + 1 - self._at, limit))

    def tell(self) -> int:
        return self._forgotten + self._at

    def seek(self, offset: int) -> None:
        del self._held[: offset - self._forgotten]
        self._forgotten, self._at = offset, 0

    def skip_to_end(self) -> None:
        while self.read(_READ_BYTES):
            self.seek(self.tell())

    def _unpack_more(self) -> bool:
        if self.is_whole:
            return False
        file_pos = self._file.seek(self._offset + self.packed_bytes)
        compressed = self._file.read(min(_READ_BYTES, self._end - file_pos))
        self._held += self._inflater.decompress(compressed)
        self.packed_bytes += len(compressed) - len(self._inflater.unused_data)
        return bool(compressed)
