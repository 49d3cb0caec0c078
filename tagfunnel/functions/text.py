"""Text normalisation shared by every feed.

All functions map a Column to a Column and are built from Spark built-ins, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped at both ends of a value: the ASCII white space characters
# (tab, line feed, vertical tab, form feed, carriage return, space) and every Unicode
# space, line and paragraph separator: U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000, and the next-line character U+0085.
EDGE_SPACE = (
    "\t\n\x0b\x0c\r \x85\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A word of a brand starts after white space or an ASCII punctuation mark
# other than the apostrophe: ! " # $ % & ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
_WORD_BREAK = r"(?<=[\s\p{Z}!-&(-/:-@\[-`{-~])"


def strip_space(col: Column) -> Column:
    """Remove all leading and trailing white space, Unicode spaces and tabs included.

    A character-set trim (no regular expression), so it stays cheap per row.
    """
    return F.btrim(col, F.lit(EDGE_SPACE))


def normalize_key(col: Column) -> Column:
    """Campaign key of a raw UTM tag: trimmed of white space, then lower-cased.

    NULL stays NULL and a blank tag becomes the empty string, which is a key of
    its own. Inner spaces and non-ASCII letters are kept. Idempotent.
    """
    return F.lower(strip_space(col))


def title_words(col: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    A word starts at the beginning or after white space or an ASCII
    punctuation mark other than the apostrophe, so ``zen-x`` becomes ``Zen-X``
    and ``qubit.io`` becomes ``Qubit.Io``.
    """
    pieces = F.split(F.lower(col), _WORD_BREAK, -1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


def normalize_brand(col: Column) -> Column:
    """Display form of a brand: trimmed, each word capitalised; NULL stays NULL."""
    return title_words(strip_space(col))


def brand_key(col: Column) -> Column:
    """Grouping key of a brand: trimmed and lower-cased."""
    return F.lower(strip_space(col))


def sale_key(invoice: Column, model: Column) -> Column:
    """Guarded sale key ``invoice_model`` with ``NA`` for a missing model.

    NULL when the invoice number is NULL, so such lines never count as sales.
    """
    return F.concat(invoice, F.lit("_"), F.coalesce(model, F.lit("NA")))


def bare_sale_key(invoice: Column, model: Column) -> Column:
    """Unguarded sale key: invoice number directly followed by the model.

    NULL when either part is NULL. ('1', '23') and ('12', '3') give the same
    key; the campaign performance table counts sales this way.
    """
    return F.concat(invoice, model)
