"""UDF handler for scoring text. This file is shipped to executors on its own, so it must not import lakemill."""

from string import ascii_letters

_COUNTED_ASCII = f"{ascii_letters} ".encode()
_ALL_ASCII = bytes(range(128))


def letter_share(text: str) -> float:
    """Return the fraction of characters that are Unicode letters or ASCII spaces, or 0 for empty text.

    ASCII is counted at the byte level, which is much faster; only non-ASCII characters are checked individually.
    """
    if not text:
        return 0.0
    encoded = text.encode()
    remaining_bytes = encoded.translate(None, _COUNTED_ASCII)
    non_ascii_chars = remaining_bytes.translate(None, _ALL_ASCII).decode()
    return (
        len(encoded) - len(remaining_bytes) + sum(map(str.isalpha, non_ascii_chars))
    ) / len(text)
