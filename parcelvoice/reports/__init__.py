"""Reports on deliveries, reviews, sellers, regions, marketing and data quality."""
