"""Parameters of the school calendar and of the grading scale.

Defaults describe the 2020-2021 school year; every job takes these objects as
arguments so another year, another holiday list or another pass mark is a
parameter change, not a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Named holiday ranges of the default school year, inclusive, in listing order.
# Where two ranges overlap, the later-listed name wins.
DEFAULT_HOLIDAYS: tuple[tuple[dt.date, dt.date, str], ...] = (
    (dt.date(2020, 10, 15), dt.date(2020, 10, 15), "Fête de l'Évacuation"),
    (dt.date(2020, 10, 28), dt.date(2020, 10, 28), "Al Mawlid (Anniversaire du Prophète)"),
    (dt.date(2020, 12, 21), dt.date(2021, 1, 3), "Vacances hiver / Nouvel An"),
    (dt.date(2021, 1, 1), dt.date(2021, 1, 1), "Jour de l'An"),
    (dt.date(2021, 1, 14), dt.date(2021, 1, 14), "Fête de la Révolution et de la Jeunesse"),
    (dt.date(2021, 2, 1), dt.date(2021, 2, 7), "Vacances mi-trimestre 2"),
    (dt.date(2021, 3, 15), dt.date(2021, 3, 28), "Vacances printemps"),
    (dt.date(2021, 3, 20), dt.date(2021, 3, 20), "Fête de l'Indépendance"),
    (dt.date(2021, 4, 9), dt.date(2021, 4, 9), "Journée des Martyrs"),
    (dt.date(2021, 5, 1), dt.date(2021, 5, 1), "Fête du Travail"),
    (dt.date(2021, 5, 13), dt.date(2021, 5, 14), "Aïd el-Fitr"),
    (dt.date(2021, 6, 25), dt.date(2021, 6, 30), "Fin année / Aïd el-Kébir approx"),
)

# French day names, Monday first.
DAY_NAMES_FR = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")

# French month names, January first.
MONTH_NAMES_FR = (
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
)

# Months of the school year in calendar order: September to June.
SCHOOL_MONTHS = (9, 10, 11, 12, 1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class SchoolCalendar:
    """One school year: first and last day, label and named holidays."""

    start: dt.date = dt.date(2020, 9, 15)
    end: dt.date = dt.date(2021, 6, 30)
    label: str = "2020-2021"
    holidays: tuple[tuple[dt.date, dt.date, str], ...] = field(default=DEFAULT_HOLIDAYS)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"school start {self.start} is after school end {self.end}")
        for s, e, name in self.holidays:
            if s > e:
                raise ValueError(f"holiday {name!r} starts after it ends")

    @property
    def first_monday(self) -> dt.date:
        return self.start - dt.timedelta(days=self.start.weekday())


@dataclass(frozen=True)
class GradeScale:
    """Valid mark range and pass mark."""

    low: float = 0.0
    high: float = 20.0
    pass_mark: float = 10.0


DEFAULT_CALENDAR = SchoolCalendar()
DEFAULT_SCALE = GradeScale()
