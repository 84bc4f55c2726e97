SELECT * FROM area_stats
