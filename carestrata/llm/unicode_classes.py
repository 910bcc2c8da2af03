"""Character classes pinned to one Unicode version, so that token ids do not depend on installed library versions.

Each Unicode release assigns new code points as letters, which shifts pre-token boundaries. The classes are
therefore read from the ICU library bundled with Spark and filtered by each character's Age property.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import SparkSession

# The Unicode version that tiktoken uses to split text.
UNICODE_VERSION = "16.0"


@cache
def members(spark: SparkSession, unicode_property: str) -> str:
    """Return the characters with a Unicode property, such as `L`, as the body of a Python `re` character class."""
    unicode_set = getattr(spark._jvm, "com.ibm.icu.text.UnicodeSet")
    matching_chars = unicode_set(f"[[:{unicode_property}:]&[:age={UNICODE_VERSION}:]]")
    # Copy into a new set: `toPattern` only lists explicit ranges for a set that was not built from a pattern.
    return unicode_set().addAll(matching_chars).toPattern(True)[1:-1]
