"""Feature naming rules. Each feature has three names.

* The *raw name* includes category values verbatim, as in ``OCCUPATION_TYPE_Nurse/carer``.
* The *working name* is the DataFrame column name used while building the table. Raw names are unsuitable because they
  may differ only in case.
* The *stored name* is the column name in the saved dataset.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from itertools import count

# In stored names, SEPARATORS are replaced with underscores and REMOVED_CHARS are dropped.
SEPARATORS = ",:-/ "
REMOVED_CHARS = '()+"'

_TRANSLATION_TABLE = str.maketrans(SEPARATORS, "_" * len(SEPARATORS), REMOVED_CHARS)


def working_name(raw_name: str) -> str:
    """Return a plain lowercase identifier for the feature that is consistent across tables."""
    if re.fullmatch(r"[A-Z][A-Z0-9_]*", raw_name):
        return raw_name.lower()
    stem = re.sub(r"[^a-z0-9]+", "_", raw_name.lower())[:48]
    return f"{stem}_{hashlib.blake2s(raw_name.encode(), digest_size=6).hexdigest()}"


def clean_name(raw_name: str) -> str:
    """Replace or remove special characters, then replace ``__`` with ``_`` in a single pass."""
    return raw_name.translate(_TRANSLATION_TABLE).replace("__", "_")


def build_name_mapping(raw_names: Iterable[str]) -> dict[str, str]:
    """Map raw names to unique cleaned names.

    On a case-insensitive collision, all but the shortest raw name get a numeric suffix.
    """
    collision_groups = defaultdict(list)
    for raw_name in raw_names:
        collision_groups[clean_name(raw_name).lower()].append(raw_name)
    used_names = set(collision_groups)
    mapping = {}
    for normalized_name, group in sorted(collision_groups.items()):
        shortest, *others = sorted(
            group, key=lambda raw_name: (len(raw_name), raw_name)
        )
        mapping[shortest] = clean_name(shortest)
        for raw_name in others:
            suffix = next(
                f"_{n}" for n in count(2) if f"{normalized_name}_{n}" not in used_names
            )
            used_names.add(normalized_name + suffix)
            mapping[raw_name] = clean_name(raw_name) + suffix
    return mapping


def build_ordered_name_mapping(
    leading_columns: Collection[str], features: Collection[str]
) -> dict[str, str]:
    """Map raw names to stored names in output order: leading columns first, then features sorted by stored name."""
    mapping = build_name_mapping([*leading_columns, *features])
    return {
        raw_name: mapping[raw_name]
        for raw_name in (*leading_columns, *sorted(features, key=mapping.get))
    }
