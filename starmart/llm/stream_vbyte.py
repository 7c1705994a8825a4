"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores each 32-bit integer in one to four bytes.

Byte lengths are stored separately from the data: two bits per value and four values per control byte, least
significant bits first. A lookup table maps each control byte to a mask of the stored bytes among its four values'
16 bytes, so neither encoding nor decoding needs a per-value loop or branch.
"""

import numpy as np

VALUE_TYPE = np.dtype("<u4")

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_EXTRA_BYTES = (np.arange(256)[:, None] >> _SHIFTS) & 3
_IS_STORED = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def count_control_bytes(n_values: int) -> int:
    """The number of control bytes for so many values."""
    return -(-n_values // 4)


def _stored(control: np.ndarray, n_values: int) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0).ravel()[: 4 * n_values])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and the data bytes of the values."""
    values = np.ascontiguousarray(values, VALUE_TYPE)
    extra_bytes = np.zeros(4 * count_control_bytes(len(values)), np.uint8)
    for max_value in (0xFF, 0xFFFF, 0xFFFFFF):
        extra_bytes[: len(values)] += values > max_value
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, values.view(np.uint8).take(_stored(control, len(values)))


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode `n_values` values from the control and data bytes produced by `encode`."""
    byte_positions = _stored(control, n_values)
    if len(control) != count_control_bytes(n_values) or len(byte_positions) != len(
        data
    ):
        raise ValueError("the control bytes do not describe the data bytes")
    padded = np.zeros(4 * n_values, np.uint8)
    padded[byte_positions] = data
    return padded.view(VALUE_TYPE)
