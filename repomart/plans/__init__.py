"""The catalog's business logic, implemented as DataFrame transformations."""
