"""Schemas of the landed tables as DDL strings, written out so that reads never infer them."""


ORDER_ENTRY = (
    "struct<order_no: string, order_time: bigint, "
    "payment: struct<payment_time: bigint, payment_amount: bigint>, "
    "orderer: struct<name: string, call: string, email: string, member_code: string>>"
)

ORDER_PAGES = (
    "page_id bigint, fetched_at timestamp, run_id bigint, page_no int, code int, "
    "data struct<pagenation: struct<total_page: int, data_count: bigint>, "
    f"list: array<{ORDER_ENTRY}>>"
)

EXPORT_LINES = ("file_name string, line_no bigint, cells array<string>")

OMS_ITEM = (
    "struct<orderSectionItemNo: string, prodName: string, qty: bigint, itemPrice: bigint, "
    "baseItemPrice: bigint, imageUrl: string, optionInfo: array<struct<key: string, value: string>>>"
)

OMS_ORDERS = (
    "batch_id bigint, landed_at timestamp, orderNo string, orderDate string, "
    "ordererName string, ordererCall string, receiverName string, receiverPhone string, "
    "receiverAddress string, saleChannelName string, sectionStatusCd string, paymentPrice bigint, "
    "orderDeliveryList array<struct<receiverName: string, receiverCall: string, zipcode: string, "
    "addr1: string, addr2: string, memo: string>>, "
    f"orderSectionList array<struct<orderSectionItemList: array<{OMS_ITEM}>>>, "
    "orderMemos array<struct<memo: string, name: string, wtime: string, isDel: string, isDone: string>>, "
    "paymentInfo struct<totalPrice: bigint, totalDeliveryPrice: bigint, totalDiscountPrice: bigint, "
    "paymentList: array<struct<data: array<struct<easy: struct<bodyData: "
    "struct<paymentMethod: string>>>>>>>"
)

_ACTIONS = "array<struct<action_type: string, value: string>>"
_METRICS = (
    "date_start string, spend string, impressions string, reach string, clicks string, "
    f"ctr string, cpc string, actions {_ACTIONS}, action_values {_ACTIONS}"
)

AD_ACCOUNT_INSIGHTS = (f"fetch_id bigint, fetched_at timestamp, {_METRICS}")

AD_CAMPAIGN_INSIGHTS = (
    f"fetch_id bigint, fetched_at timestamp, campaign_id bigint, campaign_name string, {_METRICS}"
)

COMPETITOR_LISTINGS = (
    "listing_id bigint, snapshot_date date, fetched_at timestamp, sort_code string, position int, "
    "goodsName string, normalPrice bigint, price bigint, saleRate int, reviewCount bigint, "
    "reviewScore double"
)

CHAT_MESSAGES = ("msg_id bigint, received_at timestamp, payload string")

CHAT_ALLOW_LIST = ("user_id string, role string, added_at timestamp")

MODEL_RESPONSES = (
    "response_id bigint, run_date date, kind string, created_at timestamp, raw_text string"
)

LANDED = {
    "order_pages": ORDER_PAGES,
    "export_lines": EXPORT_LINES,
    "oms_orders": OMS_ORDERS,
    "ad_account_insights": AD_ACCOUNT_INSIGHTS,
    "ad_campaign_insights": AD_CAMPAIGN_INSIGHTS,
    "competitor_listings": COMPETITOR_LISTINGS,
    "chat_messages": CHAT_MESSAGES,
    "chat_allow_list": CHAT_ALLOW_LIST,
    "model_responses": MODEL_RESPONSES,
}
