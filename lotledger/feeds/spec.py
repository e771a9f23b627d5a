"""Declarative feed specifications. A feed is one type of input file."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from lotledger.functions.text import label


@dataclass(frozen=True)
class Field:
    """An output column parsed from a single source column.

    Attributes:
        read: converts the raw cell to the stored value.
        column: the source column name, if different from ``name``.
        optional: store the column only if it is present in the input. Other missing columns are stored as null.
        sectors: the sectors the field applies to; empty means all sectors.
    """

    name: str
    read: Callable[[Column], Column] = label
    column: str | None = None
    optional: bool = False
    sectors: tuple[str, ...] = ()

    @property
    def source(self) -> str:
        return self.column or self.name


@dataclass(frozen=True)
class Lookup:
    """An output column that maps a source column to its canonical value through a dictionary lookup.

    Attributes:
        column: the source column name, if different from ``name``.
        blocking: reject the file if a lookup fails, even for an empty cell. Otherwise the failure is only reported.
        blank_reads: the lookup key to use for an empty cell.
        default: the value to store when the lookup fails.
        sectors: the sectors the lookup applies to; empty means all sectors. The column is null for other sectors.
        restyle: a transformation applied to the canonical value before it is stored.
    """

    name: str
    domain: str
    column: str | None = None
    blocking: bool = True
    blank_reads: str | None = None
    default: str | None = None
    sectors: tuple[str, ...] = ()
    restyle: Callable[[Column], Column] | None = None

    @property
    def source(self) -> str:
        return self.column or self.name


@dataclass(frozen=True)
class TemplateVariant:
    """A variant of a sector's template, detected when a file's header contains any of the ``markers``.

    Adds a boolean column ``name``. ``moved`` maps each column to the column that holds its values in this variant.
    """

    name: str
    sector: str
    markers: tuple[str, ...]
    moved: Mapping[str, str] = field(default_factory=dict)


class ProjectKeyMode(Enum):
    """How a feed's rows are resolved against the project dimension."""

    NONE = auto()
    ADD_UNKNOWN = auto()
    REJECT_UNKNOWN = auto()


@dataclass(frozen=True)
class ControlTotalSpec:
    """The control totals a feed logs per file for auditing loads.

    Attributes:
        counted: count only rows with a value in this column; None counts all rows.
        by_city: group by city as well as by date.
        totals: also sum the sector's control measures.
        read_back: reconcile the counts against the rows the load has just written.
        current_per: the key columns on which a new version supersedes earlier rows.
    """

    counted: str | None = None
    by_city: bool = True
    totals: bool = False
    read_back: bool = False
    current_per: tuple[str, ...] = ("file_name",)


@dataclass(frozen=True, eq=False)
class Feed:
    """Defines how one type of file is identified, parsed, validated and stored.

    Attributes:
        file_feeds: the feed names, as parsed from file names, that map to this feed.
        table: the target warehouse table.
        rows_table: the inbox table that holds the source rows.
        fields: must include a field named ``date_key`` if the feed is validated and versioned.
        claims: an additional catalog filter that distinguishes feeds sharing a name.
        fallbacks: maps each column to the column used to fill its nulls.
        duplicate_key: the key columns whose raw values must be unique within a file.
        dropped: columns to discard.
        keeps_other_cells: store any other undeclared columns unchanged in the ``other_cells`` map.
        dated_by_name: require a date in the file name and use it to override the row dates.
        required_sectors: the file name must specify one of these sectors.
        zero_is_value: treat 0 as a regular value in lookups.
        replaces: each run fully overwrites the table with its files. Only supported for side tables.
    """

    name: str
    file_feeds: tuple[str, ...]
    table: str
    rows_table: str = "sheet_rows"
    claims: Callable[[], Column] | None = None
    fields: tuple[Field, ...] = ()
    lookups: tuple[Lookup, ...] = ()
    variants: tuple[TemplateVariant, ...] = ()
    fallbacks: Mapping[str, str] = field(default_factory=dict)
    duplicate_key: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    keeps_other_cells: bool = True
    dated_by_name: bool = False
    required_sectors: tuple[str, ...] = ()
    zero_is_value: bool = False
    keys: ProjectKeyMode = ProjectKeyMode.NONE
    control: ControlTotalSpec | None = None
    partition_by: tuple[str, ...] = ()
    replaces: bool = False

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The source columns that are always read, defaulting to null if missing from a file."""
        return tuple(
            dict.fromkeys(
                [
                    *(column.source for column in self.fields if not column.optional),
                    *(lookup.source for lookup in self.lookups),
                    *(
                        name
                        for variant in self.variants
                        for pair in variant.moved.items()
                        for name in pair
                    ),
                    *(name for fallback in self.fallbacks.items() for name in fallback),
                    *self.duplicate_key,
                ]
            )
        )

    @property
    def optional_columns(self) -> tuple[str, ...]:
        """The source columns that are read only if present in the input."""
        required = set(self.required_columns)
        return tuple(
            column.source for column in self.fields if column.source not in required
        )

    def reduced_to(self, *columns: str | None) -> "Feed":
        """Return a copy pruned to validation inputs, the date and ``columns``, with the same validation results."""
        validates_keys = self.keys is ProjectKeyMode.REJECT_UNKNOWN
        selected_columns = {
            "date_key",
            *columns,
            *(["sub_project_name"] if validates_keys else []),
        }
        return replace(
            self,
            fields=tuple(
                column for column in self.fields if column.name in selected_columns
            ),
            lookups=tuple(
                lookup
                for lookup in self.lookups
                if lookup.blocking or validates_keys or lookup.name in selected_columns
            ),
            keys=self.keys if validates_keys else ProjectKeyMode.NONE,
            keeps_other_cells=False,
        )

    def in_sectors(self, *sectors: str) -> "Feed":
        """Return a copy restricted to files in the given sectors."""
        base_filter = self.claims or (lambda: lit(True))
        return replace(
            self, claims=lambda: base_filter() & col("sector").isin(*sectors)
        )


def job_name(action: str, feeds: Iterable[Feed]) -> str:
    """Build the job name the warehouse uses to detect whether a run on these feeds is a retry."""
    return " ".join([action, *sorted(feed.name for feed in feeds)])


def fields(
    parser: Callable[[Column], Column], *names: str, optional: bool = False
) -> tuple[Field, ...]:
    """Create fields that share a parser, each read from the source column of the same name."""
    return tuple(Field(name, parser, optional=optional) for name in names)
