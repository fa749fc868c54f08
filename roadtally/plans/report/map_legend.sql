-- uses: month_classes, choropleth_layer
SELECT mois, class_index, class_low, class_high,
       count(fid) AS n_features,
       coalesce(sum(nbr_accidents), 0)::BIGINT AS n_accidents
FROM month_classes LEFT JOIN choropleth_layer USING (mois, class_index, class_low, class_high)
GROUP BY ALL
