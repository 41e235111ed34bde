"""Hostnames and base URL of the crawled tender portal."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Portal:
    """The portal's domain, bids host and login host."""

    domain: str = "tenders.example"
    bids_host: str = "bids.tenders.example"
    login_host: str = "sso.tenders.example"

    @property
    def base_url(self) -> str:
        """The base URL for resolving relative links."""
        return f"https://{self.bids_host}"


DEFAULT_PORTAL = Portal()
