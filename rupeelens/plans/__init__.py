"""Jobs and plans that compose the operators: the star, ETL, exports, dashboard."""
