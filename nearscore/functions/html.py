"""Link extraction from saved HTML pages, as column expressions.

Pages are messy: upper-case tags, single, double or missing quotes, anchors
without ``href``, links inside comments, scripts and styles.  The steps follow
how an HTML5 parser reads a page, closely enough for catalogue pages:

1. comments, raw-text elements (``script``, ``style``, ``title``, ``textarea``
   and friends) and tags are read one after another, in one pass, so that each
   decides what the text inside it means: a comment sign in a script or an
   attribute value opens no comment, and a script in a comment is none;
2. start tags named ``a``, in any letter case, are the anchors;
3. an anchor's attributes are read in order and the first ``href`` wins;
4. character references in the value are decoded (``&amp;`` becomes ``&``).

All of it runs as Spark expressions except the decoding of uncommon
character references, which uses the HTML5 reference table of the Python
standard library in an Arrow-batched function.
"""

from __future__ import annotations

import html.entities
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments: "<!-->" and "<!--->" are empty comments; others run to "-->"
# or "--!>", or to the end of an unclosed page.  "<!...", "<?..." and "</..." that
# open nothing else are bogus comments that end at the first ">".
_COMMENT = r"<!--(?:-?>|[\s\S]*?(?:--!?>|$))|</>|<(?:[!?]|/[^A-Za-z>])[^>]*+>"
# The attributes of a tag.  Quotes matter only right after "=", where a missing end quote
# takes the rest of the page.  The quantifiers are possessive (never give back), so a tag
# with a very long attribute value is read in a loop instead of one stack frame per character.
_TAG_BODY = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|$)|'[^']*+(?:'|$)|[^\s>\"'][^\s>]*+)?+)*+"
# Elements whose content is text, not markup, up to their own end tag.
# A comment in a script can hold a script of its own, whose end tag does not end the outer one.
_INNER_SCRIPT = r"<script[\s/>](?:[^<-]++|(?!-->|</script[\s/>])[\s\S])*+(?:</script(?=[\s/>]))?+"
_SCRIPT_COMMENT = rf"<!--(?:-*+>|(?:[^<-]++|{_INNER_SCRIPT}|(?!-->|</script[\s/>])[\s\S])*+(?:-->)?+)"
_SCRIPT = rf"<script(?=[\s/>]){_TAG_BODY}>(?:[^<]++|{_SCRIPT_COMMENT}|<(?!/script[\s/>]))*+(?:</script(?=[\s/>])|$)"
_RAW_TEXT = (
    r"<(style|title|textarea|xmp|iframe|noembed|noframes)(?=[\s/>])" + _TAG_BODY + r">[\s\S]*?(?:</\1(?=[\s/>])|$)"
)
# One piece of markup.  Group 2 is the name of a start tag, group 3 its attribute text;
# both are empty for everything else.
_MARKUP = rf"(?i){_COMMENT}|{_SCRIPT}|{_RAW_TEXT}|</[a-z]{_TAG_BODY}>|<([a-z][^\s/>]*+)({_TAG_BODY})>|<[a-z]{_TAG_BODY}$"
# One attribute: its name and, optionally, '=' and a value in double, single
# or no quotes.
_ATTRIBUTE = r"([^\s/>\"'=][^\s/>=]*+)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?"


def anchor_attribute_texts(page: Column) -> Column:
    """Array with the attribute text of every anchor start tag, in page order."""
    names = F.regexp_extract_all(page, F.lit(_MARKUP), 2)
    attrs = F.regexp_extract_all(page, F.lit(_MARKUP), 3)
    tags = F.arrays_zip(names.alias("name"), attrs.alias("attrs"))
    return F.transform(F.filter(tags, lambda t: F.lower(t["name"]) == "a"), lambda t: t["attrs"])


def href_of(attributes: Column) -> Column:
    """Raw value of the first href attribute of a tag's attribute text; null if none.

    Quotes around the value are removed; character references are not yet
    decoded (see :func:`decode_references`).
    """
    names = F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), 1)
    values = F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), 2)
    pairs = F.arrays_zip(names.alias("n"), values.alias("v"))
    hrefs = F.filter(pairs, lambda p: F.lower(p["n"]) == "href")
    raw = F.get(hrefs, 0)["v"]
    unquoted = F.when(
        raw.rlike(r"^\"[\s\S]*\"$|^'[\s\S]*'$"), F.regexp_extract(raw, r"^.([\s\S]*).$", 1)
    ).otherwise(raw)
    return F.when(F.size(hrefs) > 0, unquoted)


_NAMED = html.entities.html5
_LONGEST = max(len(k) for k in _NAMED)
_REF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")
# Code points that HTML5 remaps when written as numeric references
# (the Windows-1252 range 0x80-0x9F).
_NUMERIC_FIXES = {
    0x80: 0x20AC, 0x82: 0x201A, 0x83: 0x0192, 0x84: 0x201E, 0x85: 0x2026, 0x86: 0x2020,
    0x87: 0x2021, 0x88: 0x02C6, 0x89: 0x2030, 0x8A: 0x0160, 0x8B: 0x2039, 0x8C: 0x0152,
    0x8E: 0x017D, 0x91: 0x2018, 0x92: 0x2019, 0x93: 0x201C, 0x94: 0x201D, 0x95: 0x2022,
    0x96: 0x2013, 0x97: 0x2014, 0x98: 0x02DC, 0x99: 0x2122, 0x9A: 0x0161, 0x9B: 0x203A,
    0x9C: 0x0153, 0x9E: 0x017E, 0x9F: 0x0178,
}


def _decode_attribute_value(value: str) -> str:
    """Decode character references the way HTML5 does inside an attribute value."""

    def replace(m: re.Match) -> str:
        ref = m.group(1)
        if ref.startswith("#"):
            body = ref[1:].rstrip(";")
            digits = body.lstrip("xX0") or "0"
            # More digits than any character's number has; Python reads no numbers of thousands.
            code = int(digits, 16 if body[0] in "xX" else 10) if len(digits) <= 7 else 0
            if code == 0 or code > 0x10FFFF or 0xD800 <= code <= 0xDFFF:
                return "�"
            return chr(_NUMERIC_FIXES.get(code, code))
        if ref.endswith(";") and ref in _NAMED:
            return _NAMED[ref]
        # Legacy references without ';': the longest known prefix, unless the
        # next character is '=' or alphanumeric (then the text stays as is).
        for n in range(min(len(ref), _LONGEST), 0, -1):
            head = ref[:n]
            if head in _NAMED and not head.endswith(";"):
                rest = ref[n:]
                end = m.end()
                nxt = rest[:1] or value[end : end + 1]
                if nxt and (nxt.isalnum() or nxt == "="):
                    return m.group(0)
                return _NAMED[head] + rest
        return m.group(0)

    return _REF.sub(replace, value)


# Ship this module's functions to Python workers by value, so that decoding
# works where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _decode_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else _decode_attribute_value(v))


# The five references that links commonly hold, decoded on the JVM; '&amp;'
# goes last so that '&amp;lt;' becomes '&lt;' and not '<'.
_COMMON_REFERENCES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))
_ONLY_COMMON = r"^([^&]|&(amp|lt|gt|quot|apos);)*$"


def decode_references(value: Column) -> Column:
    """Decode character references.

    Values without '&' pass unchanged, and values whose references are all
    among the five common ones are decoded with column expressions.  Spark
    runs a Python function over every row of its input, so only the values
    with other references are handed to the Arrow-batched decoder; the rest
    cross as nulls.
    """
    common = value
    for ref, char in _COMMON_REFERENCES:
        common = F.replace(common, F.lit(ref), F.lit(char))
    plain = ~value.contains("&")
    simple = value.rlike(_ONLY_COMMON)
    decoded = _decode_batch(F.when(~plain & ~simple, value))
    return F.when(plain, value).when(simple, common).otherwise(decoded)


def url_slug(href: Column, piece_from_end: int = 4) -> Column:
    """The n-th '/'-separated piece from the end of a URL; null if too short."""
    parts = F.split(href, "/", -1)
    return F.when(F.size(parts) >= piece_from_end, F.element_at(parts, -piece_from_end))
