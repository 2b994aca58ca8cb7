-- The current release with its features.
SELECT * EXCLUDE (total, size, place) FROM featured_releases WHERE is_current
