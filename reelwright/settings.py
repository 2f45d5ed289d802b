"""Business rules and job options, with their defaults."""

from dataclasses import dataclass, replace

# Title phrases that identify supplementary content: versions for deaf and for blind viewers,
# soundtrack, music album, behind the scenes, and "coming up" previews.
EXCLUDED_PHRASES = (
    "مخصوص ناشنوایان",
    "مخصوص نابینایان",
    "موسیقی متن",
    "آلبوم موسیقی",
    "پشت صحنه",
    "آنچه خواهید دید",
)

STRATEGIES = ("dual_branch", "imdb_only", "title_only")


@dataclass(frozen=True)
class FilterSettings:
    """Listing filters that an import applies in addition to the ledger and the exclusion lists."""

    keep_parents: bool = True
    drop_documentaries: bool = True
    excluded_phrases: tuple[str, ...] = EXCLUDED_PHRASES
    # The provider's labels for "documentary" and "Iran".
    documentary_genre: str = "مستند"
    documentary_country: str = "ایران"


@dataclass(frozen=True)
class ImportFormat:
    """Constant values for import rows. The Persian defaults mean "play" and "automatic"."""

    file_name: str = "پخش"
    access_type: str = "free"
    price: int = 0
    quality: str = "خودکار"
    source_id: int = 8
    link_prefix: str = "provider://movie?id="


@dataclass(frozen=True)
class ImportSettings:
    """Settings for a catalog import.

    If ``continue_on_error`` is false, violating any rule not in ``tolerated_rules`` fails the run.
    """

    provider: str = "main"
    filters: FilterSettings = FilterSettings()
    format: ImportFormat = ImportFormat()
    validate: bool = True
    continue_on_error: bool = True
    tolerated_rules: tuple[str, ...] = ()
    write_splits: bool = True
    link_host: str = "titles.example"


@dataclass(frozen=True)
class SecondProviderSettings:
    """Filters, type names and constant values for the second provider, whose catalog has no IDs."""

    provider: str = "second"
    min_rating: float = 0.0
    exclude_kids: bool = False
    movie_type: str = "Movie"
    series_type: str = "TV Show"
    subscription_required: bool = True
    hd_available: bool = True
    source_id: int = 1


@dataclass(frozen=True)
class TitleKinds:
    """The metadata service's title types that map to movies and to series."""

    movie: tuple[str, ...] = ("movie", "tvMovie")
    series: tuple[str, ...] = ("tvSeries", "tvMiniSeries")


@dataclass(frozen=True)
class EnrichmentSettings:
    """Settings for an enrichment run.

    ``threshold`` is both the similarity that a title match must exceed and the minimum confidence
    required to keep a row; 0 disables the quality filter. ``strategy`` selects lookup by ID with a
    fallback to title ('dual_branch'), by ID only, or by title only.
    """

    strategy: str = "dual_branch"
    threshold: float = 0.7
    kinds: TitleKinds = TitleKinds()
    use_translations: bool = True
    single_candidate_confidence: float = 0.0
    include_confidence_scores: bool = True
    write_run_metadata: bool = True
    write_quality_report: bool = True

    def __post_init__(self):
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; choose one of {STRATEGIES}"
            )
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"The threshold must lie from 0 to 1, not at {self.threshold}"
            )


@dataclass(frozen=True)
class Preset:
    """A predefined combination of import and enrichment settings."""

    importing: ImportSettings = ImportSettings()
    enrichment: EnrichmentSettings = EnrichmentSettings()


_STRICT_IMPORT_SETTINGS = ImportSettings(continue_on_error=False)

PRESETS = {
    "default": Preset(),
    "development": Preset(ImportSettings(validate=False)),
    "testing": Preset(replace(_STRICT_IMPORT_SETTINGS, write_splits=False)),
    "production": Preset(_STRICT_IMPORT_SETTINGS, EnrichmentSettings(threshold=0.8)),
    "performance": Preset(
        ImportSettings(validate=False, write_splits=False),
        EnrichmentSettings(threshold=0.6),
    ),
}
