"""Order analytics for an online marketplace: CSV feeds to a star schema, reports and documents."""

__version__ = "0.1.0"
