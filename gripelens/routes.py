"""Route definitions. A route groups sites that share a language, labelled corpus and model."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Route:
    """A route's labelled corpus table, its label column, and the non-reason labels to exclude."""

    name: str
    corpus: str
    label_column: str
    excluded_labels: tuple[str, ...]


SPANISH = Route("es", "labelled_es", "detraction_reason", ("Outlier", "Otros"))
PORTUGUESE = Route(
    "pt",
    "labelled_pt",
    "review",
    ("Outlier", "Otros motivos", "Ambiguo", "Problemas en el retiro en sucursal"),
)
ROUTES = (SPANISH, PORTUGUESE)

PORTUGUESE_SITE = "MLB"
SPANISH_SITE = "MLA"


def route_for_site(site: str) -> Route:
    """Return the route for ``site``. A job started for one site processes its entire route."""
    return PORTUGUESE if site == PORTUGUESE_SITE else SPANISH
