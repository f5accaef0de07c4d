"""A hash table backed by two flat arrays, for cheap broadcasting and vectorised lookups."""

from typing import NamedTuple

import numpy as np


class HashTable(NamedTuple):
    """Maps 64-bit hashes to small integers using linear probing. Key 0 marks an empty slot."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Build a table from distinct hashes and their values, with a load factor of about 0.5."""
        size = 2 * len(keys) + 1
        table = cls(np.zeros(size, np.uint64), np.zeros(size, values.dtype))
        slots = (keys % np.uint64(size)).astype(np.int64)
        while len(keys):
            is_empty = table.keys[slots] == 0
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    @classmethod
    def of_places(cls, keys: np.ndarray) -> "HashTable":
        """Build a table that maps each hash to its index in `keys`."""
        return cls.of(keys, np.arange(len(keys), dtype=np.int32))

    def get(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """Return the value for each hash, or `missing` if it is not in the table."""
        result = np.full(len(keys), missing, np.int64)
        pending_rows = np.arange(len(keys))
        slots = (keys % np.uint64(len(self.keys))).astype(np.int64)
        while len(keys):
            stored_keys = self.keys[slots]
            hit = stored_keys == keys
            result[pending_rows[hit]] = self.values[slots[hit]]
            collided = ~hit & (stored_keys != 0)
            keys = keys[collided]
            pending_rows = pending_rows[collided]
            slots = slots[collided] + 1
            slots[slots == len(self.keys)] = 0
        return result
