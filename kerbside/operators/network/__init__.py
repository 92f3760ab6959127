"""The bus network: its stops, lines, calendar and route shapes."""
