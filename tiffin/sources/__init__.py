"""Readers for the three source systems: the bonus database, the order store and the courier service."""
