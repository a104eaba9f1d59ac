SELECT *, rank() OVER (PARTITION BY institution ORDER BY amount DESC) AS place FROM institution_styles
