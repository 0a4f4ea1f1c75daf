"""Minimal perfect hashing of 64-bit keys, in numpy.

Keys fall into buckets of a few each. For every bucket, largest first, a seed is
found that sends its keys to free places; a bucket with one key names a free place
itself. The seeds are all that is stored, and ``n`` keys occupy the places 0 to
``n - 1``."""

from __future__ import annotations

import numpy as np

from storelytics.llm.textspans import mix

_KEYS_PER_BUCKET = 2
_PLACE = np.uint32(1 << 31)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def build(keys: np.ndarray) -> np.ndarray:
    """The seed of each bucket for distinct ``keys`` (unsigned 64-bit)."""
    n = len(keys)
    bucket = _buckets(keys, n)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(_bucket_count(n) + 1))
    sizes = np.diff(first)
    seeds = np.zeros(len(sizes), np.uint32)
    free = np.ones(n, bool)
    # All buckets of one size try the same seed at once; those that fit stay.
    for size in range(int(sizes.max(initial=0)), 1, -1):
        open_ = np.flatnonzero(sizes == size)
        members = keys[order[first[open_][:, None] + np.arange(size)]]
        seed = 0
        while len(open_):
            places = _places(members, np.array([seed], np.uint32), n)
            fits = free[places].all(axis=1)
            ordered = np.sort(places, axis=1)
            fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            tried = np.flatnonzero(fits)
            # Of buckets that want the same place the first one gets it.
            _, at, back = np.unique(places[tried], return_index=True, return_inverse=True)
            winner = at[back] // size
            won = tried[(winner.reshape(-1, size) == np.arange(len(tried))[:, None]).all(axis=1)]
            free[places[won]] = False
            seeds[open_[won]] = seed
            rest = np.ones(len(open_), bool)
            rest[won] = False
            open_, members = open_[rest], members[rest]
            seed += 1
    seeds[sizes == 1] = np.flatnonzero(free).astype(np.uint32) | _PLACE
    return seeds


def places(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The place of each key; a key that was not built in gets the place of another."""
    return _places(keys, seeds[_buckets(keys, n)], n)


def _bucket_count(n: int) -> int:
    return n // _KEYS_PER_BUCKET + 1


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return (mix(keys) % np.uint64(_bucket_count(n))).astype(np.int64)


def _places(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    hashed = mix(keys + (seeds.astype(np.uint64) + np.uint64(1)) * _STEP) % np.uint64(n)
    return np.where(seeds & _PLACE, seeds ^ _PLACE, hashed).astype(np.int64)
