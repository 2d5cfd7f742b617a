"""String expressions that standardise location and category names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters: ``d'arnel`` becomes ``D'Arnel`` and ``3d`` becomes ``3D``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space precedes each run.
    """
    padded = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(padded), r" (?=\p{L})", "")


def normalise_name(text: Column | str) -> Column:
    """Trim a city or category name and convert it to title case."""
    return title_case(strip(text))


def normalise_code(text: Column | str) -> Column:
    """Trim a state code and convert it to upper case."""
    return F.upper(strip(text))
