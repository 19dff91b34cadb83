"""DataFrame operators: parsing, anonymisation, batch reports, positions, profiles."""
