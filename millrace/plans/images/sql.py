"""Independent DuckDB SQL reference queries for the image jobs that do not use a model."""


def _image_status_sql(dataset: str, image_size: int, channels: int) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, *, CASE
            WHEN [height, width, channels, len(pixels)]
                 IS DISTINCT FROM [{image_size}, {image_size}, {channels}, {image_size * image_size * channels}]
            THEN 'bad_shape'
            WHEN len([v FOR v IN pixels IF v BETWEEN 0 AND 255]) < len(pixels) THEN 'bad_pixels'
            WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 'unlabelled' ELSE 'ok'
        END AS status FROM {dataset}_images"""


COLOUR_IMAGES = _image_status_sql("colour", 32, 3)
GREY_IMAGES = _image_status_sql("grey", 28, 1)

_READABLE_COLOUR = f"FROM ({COLOUR_IMAGES}) WHERE status IN ('ok', 'unlabelled')"

IMAGE_LISTING = f"""
SELECT dataset, image_id, image_set, label, status, len(pixels)::INT AS n_values,
       if(status IN ('ok', 'unlabelled'), list_sum(pixels), NULL)::BIGINT AS pixel_sum
FROM ({COLOUR_IMAGES} UNION ALL {GREY_IMAGES})"""

_CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (ok AND label = {label})" for label in range(10)
)

IMAGE_SET_PROFILE = f"""
SELECT dataset, image_set, count(*) AS n_images, count(*) FILTER (ok) AS n_ok,
       max(n_values) FILTER (ok) AS n_values,
       max(label) FILTER (ok) - min(label) FILTER (ok) + 1 AS n_classes,
       [{_CLASS_COUNTS}] AS class_counts, avg(pixel_sum / n_values) FILTER (ok) AS mean_pixel
FROM (SELECT *, status = 'ok' AS ok FROM ({IMAGE_LISTING})) GROUP BY dataset, image_set"""

IMAGE_TENSORS = f"""
SELECT image_id, image_set,
       [[(v / 255)::FLOAT FOR v IN pixels[28 * y + 1:28 * y + 28]] FOR y IN range(28)] AS matrix,
       [(label = k)::FLOAT FOR k IN range(10)] AS label_one_hot
FROM ({GREY_IMAGES}) WHERE status = 'ok'"""

_PIXEL_VALUES = f"""
SELECT image_id, label, place, place // 96 AS y, place // 3 % 32 AS x, place % 3 AS c, v
FROM (SELECT image_id, label, unnest(range(3072)) AS place, unnest(pixels) AS v
      {_READABLE_COLOUR})"""

FLIPPED_IMAGES = f"""
SELECT image_id, label, list(v ORDER BY y, x DESC, c) AS pixels FROM ({_PIXEL_VALUES}) GROUP BY ALL"""

SHIFTED_IMAGES = f"""
WITH cells AS MATERIALIZED (
    SELECT *, (image_id % 49 + 49) % 49 AS r, (r % 7 - 3)::INT AS dx, (r // 7 - 3)::INT AS dy
    FROM ({_PIXEL_VALUES}))
SELECT o.image_id, o.label, o.dx, o.dy, list(i.v ORDER BY o.place) AS pixels
FROM cells AS o JOIN cells AS i ON i.image_id = o.image_id AND i.c = o.c
 AND i.y = least(greatest(o.y - o.dy, 0), 31) AND i.x = least(greatest(o.x - o.dx, 0), 31)
GROUP BY ALL"""

ROTATED_IMAGES = f"""
WITH cells AS MATERIALIZED ({_PIXEL_VALUES}), sources AS (
    SELECT *, ((image_id % 31 + 31) % 31 - 15)::INT AS angle, radians(angle) AS a,
           least(greatest(15.5 + (x - 15.5) * cos(a) + (y - 15.5) * sin(a), 0), 31) AS sx,
           least(greatest(15.5 - (x - 15.5) * sin(a) + (y - 15.5) * cos(a), 0), 31) AS sy,
           unnest([0, 0, 1, 1]) AS below, unnest([0, 1, 0, 1]) AS beside
    FROM cells
), blended AS (
    SELECT o.image_id, o.label, angle, o.place,
           sum(i.v * (1 - abs(sx - i.x)) * (1 - abs(sy - i.y))) AS v
    FROM sources AS o JOIN cells AS i ON i.image_id = o.image_id AND i.c = o.c
     AND i.y = floor(sy)::BIGINT + below AND i.x = floor(sx)::BIGINT + beside
    GROUP BY ALL
)
SELECT image_id, label, angle, list(v::FLOAT ORDER BY place) AS pixels FROM blended GROUP BY ALL"""
