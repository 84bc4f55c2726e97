"""External benchmarks: the labour market, admission offers and other companies."""
