"""Population segments: symptom, gender, age band and ethnic group, each possibly All."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "All"

# Choices offered for each segment dimension (All keeps every row of that dimension).
SYMPTOM_CHOICES = ("All", "Depression", "Anxiety and stress disorders", "Unspecified",
                   "Invalid Data supplied", "Other")
GENDER_CHOICES = ("All", "Male", "Female")
AGE_CHOICES = ("All", "<18", "18-30", "30-50", "50-70", "+70")
ETHNICITY_CHOICES = ("All", "White", "Mixed", "Asian", "Black", "Other", "Not_known")

# The symptom choice that stands for a differently stored complaint text.
SYMPTOM_ALIASES = {"Anxiety and stress disorders": "Anxiety and stress related disorders (Total)"}

# Age labels as they appear in stored table names.
AGE_NAME_CODES = {"<18": "lt18", "18-30": "18_30", "30-50": "30_50", "50-70": "50_70",
                  "+70": "gt70", "All": "All"}

DIMENSIONS = (
    ("symptom", "PrimaryPresentingComplaint", SYMPTOM_CHOICES),
    ("gender", "gender_groups", GENDER_CHOICES),
    ("age", "age_groups", AGE_CHOICES),
    ("ethnicity", "Ethnicity", ETHNICITY_CHOICES),
)
SEGMENT_COLS = tuple(d[0] for d in DIMENSIONS)


@dataclass(frozen=True)
class Segment:
    symptom: str = ALL
    gender: str = ALL
    age: str = ALL
    ethnicity: str = ALL

    def __post_init__(self):
        for name, _, choices in DIMENSIONS:
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {choices}, got {getattr(self, name)!r}")

    def predicate(self) -> Column:
        """Rows of the segment; All parts keep everything; parts combine with AND."""
        cond = F.lit(True)
        for name, column, _ in DIMENSIONS:
            choice = getattr(self, name)
            if choice == ALL:
                continue
            stored = SYMPTOM_ALIASES.get(choice, choice) if name == "symptom" else choice
            cond = cond & (F.col(column) == F.lit(stored))
        return cond

    def table_name(self, digest: str) -> str:
        name = (f"random_sample_symptom_{self.symptom}_gender_{self.gender}"
                f"_ethnicity_{self.ethnicity}_age_{AGE_NAME_CODES[self.age]}")
        return f"{name.replace(' ', '_')}_{digest}"

    def as_tuple(self) -> tuple[str, str, str, str]:
        return (self.symptom, self.gender, self.age, self.ethnicity)


def all_segments() -> list[Segment]:
    return [Segment(*combo) for combo in itertools.product(*(d[2] for d in DIMENSIONS))]


def segment_filter(rows: DataFrame, segment: Segment) -> DataFrame:
    return rows.where(segment.predicate())


def symptom_choice(stored: Column) -> Column:
    """The symptom choice a stored complaint text belongs to, or NULL for none."""
    out = None
    for choice in SYMPTOM_CHOICES[1:]:
        value = SYMPTOM_ALIASES.get(choice, choice)
        cond = stored == F.lit(value)
        out = F.when(cond, F.lit(choice)) if out is None else out.when(cond, F.lit(choice))
    return out


def own_choices() -> dict[str, Column]:
    """Per dimension: the listed choice a row's own value is, or NULL when it is none."""
    return {
        "symptom": symptom_choice(F.col("PrimaryPresentingComplaint")),
        "gender": F.when(F.col("gender_groups").isin(*GENDER_CHOICES[1:]), F.col("gender_groups")),
        "age": F.when(F.col("age_groups").isin(*AGE_CHOICES[1:]), F.col("age_groups")),
        "ethnicity": F.when(F.col("Ethnicity").isin(*ETHNICITY_CHOICES[1:]), F.col("Ethnicity")),
    }


CELL_COLS = tuple(f"_cell_{name}" for name in SEGMENT_COLS)


def with_fine_cell(rows: DataFrame) -> DataFrame:
    """Add the row's fine cell: its own choice per dimension ('' for none), as
    ``_cell_symptom`` ... ``_cell_ethnicity``. Every segment is a union of fine cells."""
    return rows.withColumns({f"_cell_{name}": F.coalesce(own, F.lit(""))
                             for name, own in own_choices().items()})


def segment_memberships(rows: DataFrame) -> DataFrame:
    """Each row once per segment it belongs to (at most 2**4 = 16), as columns
    symptom, gender, age, ethnicity. A value that is no listed choice only joins All."""
    out = rows
    for name, own in own_choices().items():
        out = out.withColumn(name, F.explode(
            F.filter(F.array(own, F.lit(ALL)), lambda v: v.isNotNull())))
    return out
