SELECT *, rank() OVER (PARTITION BY movement ORDER BY amount DESC) AS place FROM movement_styles
