-- Year x genre grid of mean ratings, each year scaled by its largest cell.
SELECT year, genre,
       coalesce(value / nullif(max(nullif(value, 0)) OVER (PARTITION BY year), 0), 0) AS value
FROM genre_heatmap_year_rating
